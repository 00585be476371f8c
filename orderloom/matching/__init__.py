"""Entity resolution and fuzzy matching for customer accounts and spelling variants."""

from orderloom.matching.accounts import customer_identity_groups
from orderloom.matching.cities import city_spelling_repair
from orderloom.matching.people import fuzzy_customer_matching

__all__ = [
    "city_spelling_repair",
    "customer_identity_groups",
    "fuzzy_customer_matching",
]
