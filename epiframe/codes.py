"""Reference codes for the immunisation, hospital and death registers."""

# ICD-10 categories for influenza only, and for the full influenza and pneumonia block.
INFLUENZA_CODES = ("J10", "J11")
INFLUENZA_AND_PNEUMONIA_CODES = (
    "J09",
    "J10",
    "J11",
    "J12",
    "J13",
    "J14",
    "J15",
    "J16",
    "J17",
    "J18",
)

# Keywords that identify influenza vaccines, and keywords that identify other vaccines with similar names.
INFLUENZA_KEYWORDS = ("INFLUENZA", "GRIPE")
FALSE_POSITIVE_KEYWORDS = ("HAEMOPHILUS",)

# Age band labels mapped to their inclusive lower bounds, in ascending order.
AGE_BANDS = {
    "0-4": 0,
    "5-11": 5,
    "12-17": 12,
    "18-29": 18,
    "30-39": 30,
    "40-49": 40,
    "50-59": 50,
    "60+": 60,
}
ELDERLY_AGE = 60
MAX_PLAUSIBLE_AGE = 120

# Labels for the immunisation register's race codes, with fallbacks for unmapped values.
RACE_LABELS = {
    "1": "Branca",
    "2": "Preta",
    "3": "Amarela",
    "4": "Parda",
    "5": "Indígena",
}
UNKNOWN_RACE_LABEL = "Sem informação"
RACE_CODE_LABELS = {**RACE_LABELS, "99": "Sem info"}
OTHER_RACE_CODE_LABEL = "Outros"

# Dose codes for a two-dose series.
FIRST_DOSE = "1"
SECOND_DOSE = "2"

# Sex codes, and the status that marks a record version as a cancellation.
FEMALE = "F"
MALE = "M"
CANCELLED_STATUS = "cancelado"
