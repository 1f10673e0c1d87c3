"""Business constants of the replenishment pipeline.

Data values (document types, states, warehouse names) are kept exactly as the
ERP and the purchasing screens write them, because the jobs compare against
stored text.
"""

from __future__ import annotations

# Sale document types: quotes (COT) and tickets (TK) by exact type, invoices
# (FC...) and debit notes (ND...) by prefix. Credit notes (NC...) are returns.
SALE_TYPES = ("COT", "TK")
SALE_PREFIXES = ("FC", "ND")
RETURN_PREFIX = "NC"
QUOTE_TYPE = "COT"

# Document states that void a sale.
VOID_STATES = ("ANULADO", "CANCELADO", "RECHAZADO")

# Purchase document types that are not deliveries (credit and debit notes).
EXCLUDED_PURCHASE_TYPES = ("NCA", "NDA", "NCT", "NCC", "NCB")

# Warehouses whose stock and deliveries are planned: id -> name.
WAREHOUSES = {
    101: "CENTRAL ROSALES",
    102: "DEPOSITO SUR",
    205: "PLAYA LOGISTICA",
    310: "ZONA FRANCA ESTE",
}

# Purchase-order states.
IN_TRANSIT = "En camino"
PARTLY_RECEIVED = "Recibido parcial"
RECEIVED = "Recibido"
OPEN_ORDER_STATES = (IN_TRANSIT, PARTLY_RECEIVED)

# Product master values that make a product plannable.
ACTIVE_STATE = "Activo"
PRODUCT_KIND = "Producto"

# Supplier placeholders.
NO_SUPPLIER = "SIN PROVEEDOR"
ALL_SUPPLIERS = "TODOS"

# Demand windows.
DEMAND_WINDOW_DAYS = 90
HISTORY_MONTHS = 24
HORIZON_MONTHS = 12

# Value-added tax divisor: product costs include 21 % VAT.
VAT_DIVISOR = 1.21

# Traffic-light defaults, in days.
DEFAULT_LEAD_TIME_DAYS = 30
DEFAULT_SAFETY_DAYS = 15
EXTRA_COVER_DAYS = 30
NO_DEMAND_DAYS = 999

# An order closes when received units reach 95 % of ordered units,
# written as the integer ratio 19/20 so the test is exact.
CLOSE_NUMERATOR = 19
CLOSE_DENOMINATOR = 20

# New purchase orders.
NEW_ORDER_LEAD_DAYS = 15
ORDER_ID_PREFIX = "OC"
ORDER_SLUG_LENGTH = 10
ORDER_LINE_NAME_LENGTH = 80

# Invoice ledger: the list of touched orders is cut to this many characters.
LEDGER_ORDERS_LENGTH = 200
LEDGER_ORDERS_SEPARATOR = ", "

# Warehouse lists in the stock roll-ups.
LIST_SEPARATOR = " | "

# Status labels of the purchase plan, with their priorities.
STATUS_MISSING_DATA = "FALTAN DATOS"
STATUS_CRITICAL = "CRITICO"
STATUS_REORDER = "REORDEN"
STATUS_OK = "OK"
STATUS_OUT_NO_SALES = "AGOTADO SIN VENTAS"
STATUS_IDLE = "SIN MOVIMIENTO"
STATUS_REVIEW = "REVISAR"

# Traffic-light colours.
COLOUR_IDLE = "SIN_MOVIMIENTO"
COLOUR_RED = "ROJO"
COLOUR_YELLOW = "AMARILLO"
COLOUR_GREEN = "VERDE"

# Largest number of key rows a job broadcasts after counting them (about
# 40 bytes a row, so some 40 MB); above it the join shuffles both sides.
BROADCAST_MAX_ROWS = 1_000_000

# Tolerance for threshold comparisons and rounding of doubles.
TOLERANCE = 1e-9
