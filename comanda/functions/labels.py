"""Translation of Spanish labels to English.

Labels arrive with variants in case and accents (``TELÉFONO``, ``entregado``)
which must still translate, while variants in spacing (``Local ``) must not.
Both sides are folded to lower case without accents before comparing; the
output is either the English label or the original value unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented Latin letters and the plain letters they fold to, position by position.
_ACCENTED = "àáâãäåèéêëìíîïòóôõöùúûüýÿñç"
_PLAIN = "aaaaaaeeeeiiiiooooouuuuyync"

# Order status labels of the order sheet and their English names.
ORDER_STATUS = {
    "Entregado": "Delivered",
    "Cancelado": "Cancelled",
    "En preparación": "In Preparation",
    "En camino": "On The Way",
}

# Payment method labels shared by the order and sale sheets.
PAYMENT_METHOD = {
    "Tarjeta Crédito": "Credit Card",
    "Tarjeta Débito": "Debit Card",
    "Yape/Plin": "Mobile Payment",
    "Efectivo": "Cash",
}

# Sales channel labels; App and Web are the same in both languages.
CHANNEL = {
    "Local": "In-Store",
    "Telefono": "Phone",
}

# Staff role labels.
ROLE = {
    "Cajero": "Cashier",
    "Delivery": "Delivery Driver",
    "Atención al cliente": "Customer Service",
    "Supervisor de turno": "Shift Supervisor",
    "Gerente de sede": "Branch Manager",
    "Cocinero": "Cook",
}

# Staff shift labels.
SHIFT = {
    "Mañana (8-16h)": "Morning (8-16h)",
    "Tarde (14-22h)": "Afternoon (14-22h)",
    "Noche (18-02h)": "Night (18-02h)",
}

# Accepted English values after translation, per label kind.
ORDER_STATUS_VALUES = tuple(ORDER_STATUS.values())
PAYMENT_METHOD_VALUES = tuple(PAYMENT_METHOD.values())
CHANNEL_VALUES = ("In-Store", "Phone", "App", "Web")
ROLE_VALUES = tuple(ROLE.values())
SHIFT_VALUES = tuple(SHIFT.values())


def _fold_python(text: str) -> str:
    table = str.maketrans(_ACCENTED, _PLAIN)
    return text.lower().translate(table)


def fold_label(col: Column | str) -> Column:
    """Lower-case a label and strip accents; spaces are kept as they are."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.lower(c), _ACCENTED, _PLAIN)


def translate_label(col: Column | str, mapping: Mapping[str, str]) -> Column:
    """Map labels through ``mapping`` ignoring case and accents.

    Values that match no entry, and NULL, pass through unchanged.
    """
    c = F.col(col) if isinstance(col, str) else col
    folded = fold_label(c)
    out = None
    for source, target in mapping.items():
        cond = folded == F.lit(_fold_python(source))
        out = F.when(cond, F.lit(target)) if out is None else out.when(cond, F.lit(target))
    return out.otherwise(c)


def matches_any_label(col: Column | str, labels) -> Column:
    """True when the label equals one of ``labels`` ignoring case and accents."""
    c = F.col(col) if isinstance(col, str) else col
    return fold_label(c).isin([_fold_python(v) for v in labels])
