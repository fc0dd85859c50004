"""Validation rules of the retail sources: accepted values, ranges and key patterns.

These values decide which cleaned values survive, so they must stay exactly as the
sources' owners defined them (the misspelt availability label included).
"""

# Continents a store may name; a value that merely contains one is repaired to it, first match wins.
CONTINENTS = ("Europe", "America")

# Country codes a store may carry.
STORE_COUNTRIES = ("GB", "US", "DE")

# Store types.
STORE_TYPES = ("Local", "Super Store", "Mall Kiosk", "Outlet", "Web Portal")

# The store type of the single web channel store.
WEB_STORE_TYPE = "Web Portal"

# Product categories.
CATEGORIES = (
    "homeware",
    "toys-and-games",
    "food-and-drink",
    "pets",
    "sports-and-leisure",
    "health-and-beauty",
    "diy",
)

# Availability labels as the product sheet writes them; the first is misspelt at the source.
AVAILABILITY = ("Still_avaliable", "Removed")

# Spelling fix applied to the availability label after the list check.
AVAILABILITY_FIX = {"Still_avaliable": "Still_available"}

# Availability labels that mean true or false once conformed to a boolean.
AVAILABLE_TRUE = ("Still_available", "Still available")
AVAILABLE_FALSE = ("Removed",)

# Time-of-day periods of a sale.
TIME_PERIODS = ("Morning", "Midday", "Evening", "Late_Hours")

# Inclusive ranges of the date parts of a sale-time record.
MONTH_RANGE = (1, 12)
DAY_RANGE = (1, 31)
YEAR_RANGE = (1980, 2022)

# Country code repair for users.
USER_COUNTRY_FIX = {"GGB": "GB"}

# Key patterns; each must match the whole value.
STORE_CODE_PATTERN = r"[A-Z]{2,3}-[A-Z0-9]{8}"
UUID_PATTERN = r"[a-f0-9]{8}-[a-f0-9]{4}-[a-f0-9]{4}-[a-f0-9]{4}-[a-f0-9]{12}"
EAN_PATTERN = r"[0-9]{12,13}"
PRODUCT_CODE_PATTERN = r"[a-zA-Z0-9]{2}-[0-9]{5,7}[a-zA-Z]"

# Weight units that are converted to kilograms, with their divisors; any other unit counts as kg.
UNIT_DIVISORS = (("g", 1000.0), ("ml", 1000.0), ("oz", 35.274))

# Unit texts that are folded to plain grams.
UNIT_FOLDS = {" x g": "g", "g ": "g"}

# Weight classes by kilograms: Light below 3; Mid_Sized and Heavy within their inclusive
# bounds; anything else, a missing weight and weights between 40 and 41 included, needs a truck.
LIGHT_BELOW = 3.0
MID_SIZED_RANGE = (3.0, 40.0)
HEAVY_RANGE = (41.0, 140.0)
WEIGHT_CLASS_OTHER = "Truck_Required"

# Channel labels of an order row.
CHANNEL_WEB = "Web"
CHANNEL_OFFLINE = "Offline"

# Text that stands for a missing value in the sale-time records.
NULL_TOKENS = ("NULL",)

# Header line of the card-detail documents.
CARD_HEADER = "card_number|expiry_date|card_provider|date_payment_confirmed"
