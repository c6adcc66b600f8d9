"""Fixed values the reports depend on."""

# Weather condition codes and their labels, code 0 through 20 in order.
WEATHER_TYPE_LABELS = [
    "Normal", "Fog", "HeavyFog", "Thunder", "SmallHail", "Hail", "Glaze",
    "Dust", "Smoke", "Blowing", "Tornado", "HighWind", "Mist", "Drizzle",
    "FreezingDrizzle", "Rain", "FreezingRain", "Snow", "UnknownPrecip",
    "Ground", "Freezing",
]

# Extreme-event labels, in the order the rules are tried; "other" is the
# fallback label that no row reaches.
EVENT_TYPES = ["extreme_heat", "extreme_cold", "heavy_rain", "heavy_snow", "tornado", "other"]

# The two raw observation sources.
SOURCE_TYPES = ["historical", "streaming"]

# European country codes used by the yearly precipitation series.
EUROPEAN_SERIES_COUNTRIES = [
    "UK", "FR", "DE", "IT", "ES", "PL", "NL", "BE", "PT", "SE",
    "NO", "FI", "DK", "AT", "CH", "CZ", "HU", "RO", "GR", "TR",
]

# Station-id country prefixes (FIPS 10-4) of the European precipitation report.
EUROPEAN_FIPS_CODES = [
    "AL", "AN", "AU", "BE", "BO", "CY", "DA", "EI", "EZ", "EN",
    "FI", "FR", "GG", "GI", "GK", "GM", "GR", "HR", "HU", "IC",
    "IM", "IT", "JE", "LG", "LH", "LO", "LS", "LU", "MD", "MK",
    "MN", "MT", "NL", "NO", "PL", "PO", "RO", "SI", "SM", "SP",
    "SW", "SZ", "TU", "UK", "UP", "VT",
]

# Country names for those FIPS 10-4 codes, in the same order.
EUROPEAN_FIPS_NAMES = {
    "AL": "Albania", "AN": "Andorra", "AU": "Austria", "BE": "Belgium",
    "BO": "Belarus", "CY": "Cyprus", "DA": "Denmark", "EI": "Ireland",
    "EZ": "Czechia", "EN": "Estonia", "FI": "Finland", "FR": "France",
    "GG": "Georgia", "GI": "Gibraltar", "GK": "Guernsey", "GM": "Germany",
    "GR": "Greece", "HR": "Croatia", "HU": "Hungary", "IC": "Iceland",
    "IM": "Isle of Man", "IT": "Italy", "JE": "Jersey", "LG": "Latvia",
    "LH": "Lithuania", "LO": "Slovakia", "LS": "Liechtenstein", "LU": "Luxembourg",
    "MD": "Moldova", "MK": "North Macedonia", "MN": "Monaco", "MT": "Malta",
    "NL": "Netherlands", "NO": "Norway", "PL": "Poland", "PO": "Portugal",
    "RO": "Romania", "SI": "Slovenia", "SM": "San Marino", "SP": "Spain",
    "SW": "Sweden", "SZ": "Switzerland", "TU": "Turkey", "UK": "United Kingdom",
    "UP": "Ukraine", "VT": "Vatican City",
}
