"""Code lists of the daily station archive.

The values below are the archive's published code meanings. They are kept in
the order the archive documents them, so they can be checked against that
documentation line by line.
"""

from __future__ import annotations

# Elements with a documented unit: code -> label.
ELEMENT_LABELS: dict[str, str] = {
    "PRCP": "Precipitation (tenths of mm)",
    "SNOW": "Snowfall (mm)",
    "SNWD": "Snow depth (mm)",
    "TMAX": "Maximum temperature (tenths of degrees C)",
    "TMIN": "Minimum temperature (tenths of degrees C)",
}

# Measurement flag: code -> meaning. A blank flag means no measurement information applies.
M_FLAG_LABELS: dict[str, str] = {
    "B": "precipitation total formed from two 12-hour totals",
    "D": "precipitation total formed from four six-hour totals",
    "H": "highest or lowest hourly temperature, or average of hourly values",
    "K": "converted from knots",
    "L": "temperature appears to be lagged",
    "O": "converted from oktas",
    "P": "missing presumed zero",
    "T": "trace of precipitation, snowfall, or snow depth",
    "W": "converted from 16-point WBAN code",
}
M_FLAG_BLANK_LABEL = "no measurement information applicable"

# Quality flag: code -> the check that failed. A blank flag means every check passed.
Q_FLAG_LABELS: dict[str, str] = {
    "D": "failed duplicate check",
    "G": "failed gap check",
    "I": "failed internal consistency check",
    "K": "failed streak/frequent-value check",
    "L": "failed check on length of multiday period",
    "M": "failed mega-consistency check",
    "N": "failed naught check",
    "O": "failed climatological outlier check",
    "R": "failed lagged range check",
    "S": "failed spatial consistency check",
    "T": "failed temporal consistency check",
    "W": "temperature too warm for snow",
    "X": "failed bounds check",
    "Z": "flagged as a result of an official Datzilla investigation",
}
Q_FLAG_BLANK_LABEL = "passed all quality checks"

# Source flag: code -> data source. A blank source flag has no label.
S_FLAG_LABELS: dict[str, str] = {
    "0": "U.S. Cooperative Summary of the Day",
    "A": "U.S. Automated Surface Observing System (ASOS)",
    "B": "U.S. ASOS data for October 2000 - December 2005",
    "C": "Environment Canada",
    "E": "European Climate Assessment and Dataset (ECA&D)",
    "G": "Official Global Climate Observing System (GCOS) or other government-supplied data",
    "M": "Monthly METAR Extract",
    "N": "Community Collaborative Rain, Hail, and Snow (CoCoRaHS)",
    "R": "NCEI Reference Network Database",
    "S": "Global Summary of the Day",
}

# Network code (third character of a station id): code -> numbering system.
NETWORK_NAMES: dict[str, str] = {
    "0": "unspecified",
    "1": "CoCoRaHS",
    "C": "U.S. Cooperative Network",
    "E": "ECA&D",
    "M": "World Meteorological Organization",
    "N": "National Meteorological or Hydrological Center",
    "R": "U.S. Interagency Remote Automatic Weather Station (RAWS)",
    "S": "U.S. Natural Resources Conservation Service SNOTEL",
    "W": "WBAN",
}

# Networks whose own station number is the tail of the id: code -> number of trailing characters.
NETWORK_NUMBER_LENGTH: dict[str, int] = {"C": 6, "M": 5, "W": 5}

# The 50 U.S. state postal codes, alphabetical by state name.
FIFTY_STATES: tuple[str, ...] = (
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA",
    "HI", "ID", "IL", "IN", "IA", "KS", "KY", "LA", "ME", "MD",
    "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ",
    "NM", "NY", "NC", "ND", "OH", "OK", "OR", "PA", "RI", "SC",
    "SD", "TN", "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY",
)

# The five core elements of the archive.
CORE_ELEMENTS: tuple[str, ...] = ("PRCP", "SNOW", "SNWD", "TMAX", "TMIN")

# Station membership flags: (column, value) -> network name reported by select_network_stations.
NETWORK_FLAGS: tuple[tuple[str, str], ...] = (
    ("gsn_flag", "GSN"),
    ("hcn_crn_flag", "HCN"),
    ("hcn_crn_flag", "CRN"),
)
