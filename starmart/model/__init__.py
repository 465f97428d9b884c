"""The retail data model: table definitions and business rules."""
