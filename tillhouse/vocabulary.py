"""Allowed values and required keys for storefront events."""

# Event types, in funnel order. The last two have a price and a quantity.
PAGE_VIEW = "page_view"
ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"
EVENT_TYPES = (PAGE_VIEW, ADD_TO_CART, PURCHASE)
CART_EVENT_TYPES = (ADD_TO_CART, PURCHASE)

# Allowed product categories in the catalog.
CATEGORIES = (
    "electronics",
    "home_and_kitchen",
    "apparel",
    "beauty",
    "sports_and_outdoors",
    "books",
)

# Keys required in every landed event. Missing keys are reported in this order.
TEXT_KEYS = (
    "event_id",
    "event_type",
    "user_id",
    "session_id",
    "product_id",
    "product_category",
)
REQUIRED_KEYS = (*TEXT_KEYS, "timestamp")
