"""Column expressions that classify portal HTML elements and extract their text.

Each function takes a single element as returned by `page_elements`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadmill.functions.links import extract_url_param
from leadmill.functions.text import clean, null_to_empty, collapse_whitespace

# HTML markers that identify the embedded dashboard, lead type links and sign-in form fields.
DASHBOARD_FRAME_ID = "myIframe"
LEAD_LINK_MARK = "leads?key="
CREDENTIAL_FIELDS = ("email", "password")


def element_text(element: Column) -> Column:
    """Return the element's full text, cleaned and with whitespace collapsed."""
    return collapse_whitespace(clean(F.array_join(element["pieces"], "")))


def tight_text(element: Column) -> Column:
    """Clean each of the element's text fragments and concatenate them without a separator."""
    return F.array_join(
        F.transform(element["pieces"], lambda fragment: clean(fragment)), ""
    )


def is_anchor(element: Column) -> Column:
    """Match an `a` element with an href attribute, even an empty one."""
    return (element["tag"] == "a") & element["href"].isNotNull()


def is_dashboard_frame(element: Column) -> Column:
    """Match the iframe that embeds the dashboard in the control panel."""
    return (element["tag"] == "iframe") & (element["id"] == DASHBOARD_FRAME_ID)


def is_lead_link(element: Column) -> Column:
    """Match a link that has non-empty text and points to a lead type page."""
    has_lead_type = (
        element["href"].contains(LEAD_LINK_MARK)
        & extract_url_param(element["href"], "type").isNotNull()
    )
    return (element["tag"] == "a") & has_lead_type & (element_text(element) != "")


def is_leads_menu(element: Column) -> Column:
    """Match a button or link that opens the leads section.

    A link to a specific lead type matches only if it is a menu item labelled exactly "Leads".
    """
    text = element_text(element)
    opens_section = (element["tag"] == "button") | ~null_to_empty(
        element["href"]
    ).contains("type=")
    return (text.contains("Leads") & opens_section) | (
        element["in_menu"] & (text == "Leads")
    )


def is_export_button(element: Column) -> Column:
    """Match a button or link that exports to Excel."""
    text = element_text(element)
    return text.contains("Export") & text.contains("Excel")


def is_hidden_field(element: Column) -> Column:
    """Match a named hidden form input, excluding the credential fields that the sign-in request sets itself."""
    is_hidden = element["in_form"] & (F.lower(element["type"]) == "hidden")
    return is_hidden & ~element["name"].isin("", *CREDENTIAL_FIELDS)
