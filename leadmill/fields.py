"""Constants for lead data: column names, accepted headers and lookup values."""

LEAD_KEY = ("email", "date", "resource")
PERSON_FIELDS = ("name", "company", "phone", "country", "state", "city", "address")
EXPORT_FIELDS = ("email", *PERSON_FIELDS, "date", "resource")
SOURCED_FIELDS = (*EXPORT_FIELDS, "source_type", "source_file")
LEAD_FIELDS = (*SOURCED_FIELDS, "imported_at")

CONTACT_PROPERTIES = (
    "firstname",
    "lastname",
    "company",
    "phone",
    "country",
    "state",
    "state_region",
    "city",
    "address",
)

# CRM properties used to tag contacts synced from a spreadsheet.
SYNC_FLAG = "google_sheet_sync"
SYNC_DATE = "google_sheet_sync_date"
SHEET_ORIGIN_PROPERTIES = {
    "resource": "google_sheet_resource",
    "source_type": "google_sheet_source_type",
    "source_file": "google_sheet_source_file",
}
SHEET_SYNC_PROPERTIES = (SYNC_FLAG, SYNC_DATE, *SHEET_ORIGIN_PROPERTIES.values())

# Header aliases for each field in portal exports, in order of preference.
PRODUCT_URL_HEADER = "Product Url"
FIELD_HEADERS = {
    "email": ("User Email", "email"),
    "name": ("User Name", "name"),
    "company": ("User Company", "company"),
    "phone": ("User Telephone", "telephone", "phone"),
    "country": ("User Country", "country"),
    "state": ("User State", "state"),
    "city": ("User City", "city"),
    "address": ("User Address", "address"),
    "date": ("Downloaded On", "downloaded_on"),
    "resource": ("Part Number", "White Paper Title", PRODUCT_URL_HEADER),
}

# Placeholders that spreadsheet and statistics tools write for missing values.
NULL_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "None",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

DATASHEET = "Datasheet"
WHITEPAPER = "Whitepaper"
QUOTATION = "Quotation"
INQUIRY = "Contact Inquiry"
OTHER_SOURCE = "Other"

# File name keywords used to infer the source type; the first matching type takes precedence.
SOURCE_TYPE_KEYWORDS = {
    DATASHEET: ("datasheet", "data_sheet"),
    WHITEPAPER: ("whitepaper",),
    QUOTATION: ("quotation",),
    INQUIRY: ("inquiry", "contact"),
}

# The 50 US states, which are the only values that the CRM accepts in its state property.
US_STATES = (
    "Alabama",
    "Alaska",
    "Arizona",
    "Arkansas",
    "California",
    "Colorado",
    "Connecticut",
    "Delaware",
    "Florida",
    "Georgia",
    "Hawaii",
    "Idaho",
    "Illinois",
    "Indiana",
    "Iowa",
    "Kansas",
    "Kentucky",
    "Louisiana",
    "Maine",
    "Maryland",
    "Massachusetts",
    "Michigan",
    "Minnesota",
    "Mississippi",
    "Missouri",
    "Montana",
    "Nebraska",
    "Nevada",
    "New Hampshire",
    "New Jersey",
    "New Mexico",
    "New York",
    "North Carolina",
    "North Dakota",
    "Ohio",
    "Oklahoma",
    "Oregon",
    "Pennsylvania",
    "Rhode Island",
    "South Carolina",
    "South Dakota",
    "Tennessee",
    "Texas",
    "Utah",
    "Vermont",
    "Virginia",
    "Washington",
    "West Virginia",
    "Wisconsin",
    "Wyoming",
)
