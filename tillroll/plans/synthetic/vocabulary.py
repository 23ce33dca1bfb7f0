"""Word lists and sampling weights for synthetic data generation."""

FIRST_NAMES = ("Amara", "Bruno", "Chen", "Dalia", "Emil", "Farah", "Goran", "Hana")
LAST_NAMES = (
    "Adeyemi",
    "Berg",
    "Costa",
    "Dubois",
    "Eriksen",
    "Fujita",
    "Gupta",
    "Novak",
)

# Reserved example domains, so that generated addresses can never reach a real person.
EMAIL_DOMAINS = ("example.com", "example.net", "example.org", "mail.example")

# The eight customer countries.
COUNTRIES = ("USA", "UK", "Canada", "Australia", "Germany", "France", "Japan", "India")

# Product name prefixes for each of the eight categories.
NAME_PREFIXES_BY_CATEGORY = {
    "electronics": ("Compact", "Cordless", "Portable", "Rechargeable"),
    "home": ("Cosy", "Handmade", "Rustic", "Stackable"),
    "beauty": ("Gentle", "Herbal", "Radiant", "Unscented"),
    "books": ("Annotated", "Collected", "Illustrated", "Pocket"),
    "clothing": ("Knitted", "Lightweight", "Tailored", "Waterproof"),
    "sports": ("Endurance", "Indoor", "Junior", "Trail"),
    "toys": ("Cuddly", "Magnetic", "Musical", "Wooden"),
    "automotive": ("All-Weather", "Chrome", "Reinforced", "Universal"),
}

REVIEW_WORDS = (
    "arrived",
    "decent",
    "handy",
    "lovely",
    "price",
    "quickly",
    "solid",
    "useful",
    "works",
)

# Distributions of order statuses and review ratings, in percent.
STATUS_WEIGHTS = {
    "pending": 5,
    "paid": 60,
    "shipped": 25,
    "cancelled": 5,
    "returned": 5,
}
RATING_WEIGHTS = {5: 40, 4: 30, 3: 15, 2: 10, 1: 5}
