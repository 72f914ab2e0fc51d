"""Grouping and join keys.

The id always comes first. Spark sorts by a short prefix of the first key column and compares whole
rows only on a tie, so leading with the market or the month would make every sort much slower.
"""

MARKET_MONTH_KEY = ["market", "data_month"]

# A device id, as named in the source tables.
ID_KEY = ["ifa", "market"]
ID_MONTH_KEY = [*ID_KEY, "data_month"]

# The same id as named in the pairs table, where it identifies the owner's previous device.
OWNER_KEY = ["old_ifa", "market"]
OWNER_MONTH_KEY = [*OWNER_KEY, "data_month"]

LINK_KEY = ["old_ifa", "new_ifa", "market"]
HOUSEHOLD_KEY = ["household_id", "market"]
