"""Column-level helpers: date parsing, label translation and decimal rounding."""

from comanda.functions.dates import parse_date_text
from comanda.functions.labels import fold_label, translate_label
from comanda.functions.numeric import growth_percent, money_percent_of, percent_of, rounded_mean

__all__ = ["parse_date_text", "fold_label", "translate_label", "percent_of", "money_percent_of", "growth_percent", "rounded_mean"]
