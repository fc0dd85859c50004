"""Column expressions for cleaning and conforming retail data.

All of them build native Spark expressions; none runs Python per row.
"""

from tillroll.functions import dates, json, labels, numbers, rules, text

__all__ = ["dates", "json", "labels", "numbers", "rules", "text"]
