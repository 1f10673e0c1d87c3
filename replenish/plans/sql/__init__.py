"""Reference SQL for the jobs, written for DuckDB.

Each constant states, independently of the Spark code, what one job returns,
over views named after the stored tables. The business day is the newest
stock snapshot, as in the jobs. ``computed_at`` (the build time) is left out.
Tests run both sides and compare the rows.

The SQL is assembled from shared common-table expressions: the chain from
the stored tables to the purchase plan is written once, and each job selects
from the step it needs.
"""

from __future__ import annotations


def _r(x: str, digits: int = 0) -> str:
    """Round half away from zero with the 1e-9 tolerance, as a DOUBLE."""
    s = f"{10 ** digits}.0"
    return f"(sign({x}) * floor(abs({x}) * {s} + 0.5 + 1e-9) / {s} + 0.0)"


def _ri(x: str) -> str:
    """Round half away from zero to a BIGINT."""
    return f"CAST({_r(x)} AS BIGINT)"


def _key(x: str) -> str:
    return f"upper(trim({x}))"


PARAMS = "params AS (SELECT max(snapshot_date) AS as_of FROM stock_levels)"

STOCK_CTES = f"""
today AS (SELECT s.* FROM stock_levels s, params p WHERE s.snapshot_date = p.as_of),
breakdown AS (
  SELECT {_key('sku')} AS sku, sum(available) AS stock,
         string_agg(warehouse || ':' || CAST({_ri('available')} AS VARCHAR), ' | '
                    ORDER BY warehouse, {_ri('available')}) FILTER (WHERE available IS NOT NULL)
           AS warehouse_detail
  FROM today WHERE sku IS NOT NULL GROUP BY 1),
consolidated AS (
  SELECT {_key('sku')} AS sku, sum(on_hand) AS on_hand, sum(reserved) AS reserved,
         sum(available) AS available, max(synced_at) AS last_sync,
         string_agg(account || '/' || warehouse || ':' || CAST({_ri('available')} AS VARCHAR), ' | '
                    ORDER BY account, warehouse, {_ri('available')}) FILTER (WHERE available IS NOT NULL)
           AS locations
  FROM today WHERE sku IS NOT NULL GROUP BY 1),
staged_stock AS (SELECT * FROM today WHERE sku IS NOT NULL AND available > 0),
positive_totals AS (
  SELECT {_key('sku')} AS sku, sum(available) AS stock, sum(on_hand) AS on_hand,
         sum(reserved) AS reserved, max(synced_at) AS last_sync
  FROM staged_stock GROUP BY 1)"""

DEMAND_CTES = f"""
window_sales AS (
  SELECT s.* FROM raw_sales s, params p WHERE s.date >= p.as_of - 90 AND s.date <= p.as_of),
bundle AS (
  SELECT {_key('b.component_sku')} AS component_sku, sum(w.quantity * b.units) AS bundle_units
  FROM window_sales w JOIN bundle_parts b ON {_key('b.bundle_sku')} = {_key('w.sku')}
  GROUP BY 1),
direct AS (
  SELECT {_key('sku')} AS sku, sum(quantity) AS units, max(date) AS last_sale
  FROM window_sales GROUP BY 1),
trailing_units AS (
  SELECT d.sku, d.units AS direct_units_90d, coalesce(b.bundle_units, 0) AS bundle_units_90d,
         d.units + coalesce(b.bundle_units, 0) AS units_90d,
         (d.units + coalesce(b.bundle_units, 0)) / 90.0 AS daily_rate, d.last_sale
  FROM direct d LEFT JOIN bundle b ON b.component_sku = d.sku),
monthly AS (
  SELECT {_key('s.sku')} AS sku, CAST(year(s.date) AS INTEGER) AS year,
         CAST(month(s.date) AS INTEGER) AS month, sum(s.quantity) AS units
  FROM raw_sales s, params p
  WHERE s.sku IS NOT NULL AND s.date >= CAST(p.as_of - INTERVAL 24 MONTH AS DATE) AND s.date <= p.as_of
  GROUP BY ALL),
baseline AS (
  SELECT m.sku, avg(m.units) AS baseline FROM monthly m, params p
  WHERE m.year >= year(p.as_of) - 1 GROUP BY m.sku HAVING avg(m.units) > 0),
seasonal AS (
  SELECT m.sku, m.month, arg_max(m.units, m.year) / b.baseline AS index
  FROM monthly m JOIN baseline b ON b.sku = m.sku GROUP BY m.sku, m.month, b.baseline),
peak_months AS (
  SELECT {_key('s.sku')} AS sku, CAST(month(s.date) AS INTEGER) AS month, sum(s.quantity) AS units
  FROM raw_sales s, params p WHERE s.sku IS NOT NULL AND year(s.date) = year(p.as_of) - 1
  GROUP BY ALL),
peak AS (
  SELECT sku, month AS peak_month, units AS peak_units FROM (
    SELECT *, row_number() OVER (PARTITION BY sku ORDER BY units DESC, month ASC) AS rn
    FROM peak_months) WHERE rn = 1),
staged_sales AS (
  SELECT * FROM raw_sales WHERE date IS NOT NULL AND sku IS NOT NULL AND quantity > 0),
velocity AS (
  SELECT {_key('sku')} AS sku, count(DISTINCT date) AS selling_days, sum(quantity) AS total_units,
         min(date) AS first_sale, max(date) AS last_sale,
         {_r('sum(quantity) / (date_diff(\'day\', min(date), max(date)) + 1)', 2)} AS daily_demand
  FROM staged_sales WHERE is_quote IS NOT TRUE GROUP BY 1)"""

PLAN_CTES = f"""
terms AS (
  SELECT {_key('ps.sku')} AS sku, ps.supplier_id, ps.planning_state, st.supplier_name,
         st.lead_time_days, st.safety_days
  FROM product_sources ps
  LEFT JOIN supplier_terms st ON split_part(st.supplier_id, '.', 1) = split_part(ps.supplier_id, '.', 1)),
base AS (
  SELECT CASE WHEN a.supplier IS NULL OR trim(a.supplier) = '' THEN 'SIN PROVEEDOR'
              ELSE trim(a.supplier) END AS supplier,
         {_key('a.sku')} AS sku, a.product_name, a.category,
         coalesce(bd.stock, 0) AS stock, coalesce(t.daily_rate, 0) AS daily_rate,
         coalesce(t.units_90d, 0) AS units_90d, coalesce(t.direct_units_90d, 0) AS direct_units_90d,
         coalesce(t.bundle_units_90d, 0) AS bundle_units_90d, t.last_sale,
         tm.lead_time_days, tm.safety_days, bd.warehouse_detail, coalesce(a.cost, 0) AS cost
  FROM products a
  LEFT JOIN trailing_units t ON t.sku = {_key('a.sku')}
  LEFT JOIN terms tm ON tm.sku = {_key('a.sku')}
  LEFT JOIN breakdown bd ON bd.sku = {_key('a.sku')}
  WHERE a.state = 'Activo' AND a.kind = 'Producto'),
horizon_months AS (
  SELECT b.sku, b.lead_time_days, b.safety_days,
         month(CAST(date_trunc('month', p.as_of) + to_months(CAST(r.k AS INTEGER)) AS DATE)) AS month
  FROM base b CROSS JOIN params p CROSS JOIN range(12) AS r(k)
  WHERE b.lead_time_days IS NOT NULL AND b.safety_days IS NOT NULL
    AND CAST(date_trunc('month', p.as_of) + to_months(CAST(r.k AS INTEGER)) AS DATE)
        <= p.as_of + CAST(b.lead_time_days + b.safety_days AS INTEGER)),
horizon AS (
  SELECT h.sku, h.lead_time_days, h.safety_days, avg(coalesce(s.index, 1.0)) AS seasonal_factor
  FROM horizon_months h LEFT JOIN seasonal s ON s.sku = h.sku AND s.month = h.month
  GROUP BY h.sku, h.lead_time_days, h.safety_days),
projected AS (
  SELECT b.*, coalesce(h.seasonal_factor, 1.0) AS seasonal_factor,
         b.daily_rate * coalesce(h.seasonal_factor, 1.0) AS projected_rate
  FROM base b LEFT JOIN horizon h ON h.sku = b.sku),
projected2 AS (
  SELECT *,
    CASE WHEN lead_time_days IS NULL THEN 0 WHEN safety_days IS NULL THEN NULL
         ELSE greatest(0, {_ri('projected_rate * (lead_time_days + safety_days) - stock')}) END
      AS units_to_order,
    CASE WHEN projected_rate = 0 THEN NULL ELSE {_ri('stock / projected_rate')} END AS days_of_stock
  FROM projected),
classified AS (
  SELECT *,
    CASE WHEN lead_time_days IS NULL THEN 'FALTAN DATOS'
         WHEN projected_rate > 0 AND stock <= projected_rate * lead_time_days + 1e-9 THEN 'CRITICO'
         WHEN projected_rate > 0 AND stock <= projected_rate * (lead_time_days + safety_days) + 1e-9 THEN 'REORDEN'
         WHEN projected_rate > 0 THEN 'OK'
         WHEN projected_rate = 0 AND stock = 0 THEN 'AGOTADO SIN VENTAS'
         WHEN projected_rate = 0 AND stock > 0 THEN 'SIN MOVIMIENTO'
         ELSE 'REVISAR' END AS status,
    CAST(CASE WHEN projected_rate > 0 AND stock <= projected_rate * lead_time_days + 1e-9 THEN 1
         WHEN projected_rate > 0 AND stock <= projected_rate * (lead_time_days + safety_days) + 1e-9 THEN 2
         WHEN projected_rate > 0 THEN 3
         WHEN projected_rate = 0 AND stock = 0 THEN 4
         WHEN projected_rate = 0 AND stock > 0 THEN 5
         WHEN lead_time_days IS NULL THEN 6
         ELSE 7 END AS INTEGER) AS priority
  FROM projected2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY supplier ORDER BY units_90d DESC, sku ASC) AS INTEGER)
    AS sales_rank
  FROM classified),
plan AS (
  SELECT r.supplier, r.sku, r.product_name, r.category, r.stock, r.daily_rate, r.projected_rate,
         r.units_90d, r.direct_units_90d, r.bundle_units_90d, {_r('r.seasonal_factor', 2)} AS seasonal_factor,
         r.lead_time_days, r.safety_days, r.days_of_stock, r.units_to_order, r.warehouse_detail,
         {_r('r.cost / 1.21', 2)} AS net_cost, coalesce(pk.peak_units, 0) AS peak_units, pk.peak_month,
         r.sales_rank, r.status, r.priority
  FROM ranked r LEFT JOIN peak pk ON pk.sku = r.sku)"""


def _traffic_light(name: str, totals: str, velocity: str, day: str = "") -> str:
    """Traffic-light CTE over a positive-totals and a velocity step; ``day``
    names a key column both steps share (it leads the output)."""
    lead = f"s.{day}, " if day else ""
    on_day = f" AND v.{day} = s.{day}" if day else ""
    return f"""
{name} AS (
  SELECT {lead}s.sku, s.stock, coalesce(v.daily_demand, 0) AS daily_demand,
         coalesce(v.total_units, 0) AS total_units, coalesce(v.selling_days, 0) AS selling_days,
         CASE WHEN coalesce(v.daily_demand, 0) = 0 THEN 999 ELSE {_ri('s.stock / v.daily_demand')} END
           AS days_of_stock,
         coalesce(t.lead_time_days, 30) AS lead_time_days, coalesce(t.safety_days, 15) AS safety_days,
         {_ri('coalesce(v.daily_demand, 0) * (coalesce(t.lead_time_days, 30) + coalesce(t.safety_days, 15))')}
           AS reorder_point,
         greatest(0, {_ri('coalesce(v.daily_demand, 0) * (coalesce(t.lead_time_days, 30) + coalesce(t.safety_days, 15) + 30) - s.stock')})
           AS suggested_units,
         CASE WHEN coalesce(v.daily_demand, 0) = 0 THEN 'SIN_MOVIMIENTO'
              WHEN s.stock <= coalesce(v.daily_demand, 0) * coalesce(t.lead_time_days, 30) + 1e-9 THEN 'ROJO'
              WHEN s.stock <= coalesce(v.daily_demand, 0) * (coalesce(t.lead_time_days, 30) + coalesce(t.safety_days, 15)) + 1e-9 THEN 'AMARILLO'
              ELSE 'VERDE' END AS colour,
         t.supplier_id, t.planning_state, t.supplier_name, s.last_sync, v.last_sale
  FROM {totals} s LEFT JOIN {velocity} v ON v.sku = s.sku{on_day} LEFT JOIN terms t ON t.sku = s.sku)"""


# Every stored stock day as a business day: that day's positive stock and
# velocity over the staged non-quote sales dated up to it.
HISTORY_LIGHT_CTES = f"""
stock_days AS (SELECT DISTINCT snapshot_date AS as_of FROM stock_levels),
totals_by_day AS (
  SELECT snapshot_date AS as_of, {_key('sku')} AS sku, sum(available) AS stock, sum(on_hand) AS on_hand,
         sum(reserved) AS reserved, max(synced_at) AS last_sync
  FROM stock_levels WHERE sku IS NOT NULL AND available > 0 GROUP BY 1, 2),
velocity_by_day AS (
  SELECT d.as_of, {_key('s.sku')} AS sku, count(DISTINCT s.date) AS selling_days,
         sum(s.quantity) AS total_units, min(s.date) AS first_sale, max(s.date) AS last_sale,
         {_r('sum(s.quantity) / (date_diff(\'day\', min(s.date), max(s.date)) + 1)', 2)} AS daily_demand
  FROM stock_days d JOIN staged_sales s ON s.date <= d.as_of
  WHERE s.is_quote IS NOT TRUE GROUP BY 1, 2)"""

CHAIN = (
    f"WITH {PARAMS},{STOCK_CTES},{DEMAND_CTES},{PLAN_CTES},"
    + _traffic_light("traffic_light", "positive_totals", "velocity")
    + f",{HISTORY_LIGHT_CTES},"
    + _traffic_light("traffic_light_by_day", "totals_by_day", "velocity_by_day", "as_of")
)


def _chain(select: str) -> str:
    return f"{CHAIN}\n{select}\n"


OPEN = "('En camino', 'Recibido parcial')"

ORDER_CTES = f"""
open_ids AS (SELECT DISTINCT order_id FROM purchase_orders WHERE state IN {OPEN}),
open_lines AS (SELECT l.* FROM order_lines l WHERE l.order_id IN (SELECT order_id FROM open_ids)),
open_headers AS (
  SELECT order_id, ordered_on, supplier FROM (
    SELECT order_id, ordered_on, supplier,
           row_number() OVER (PARTITION BY order_id ORDER BY ordered_on ASC NULLS FIRST, supplier ASC NULLS FIRST) AS rn
    FROM purchase_orders WHERE state IN {OPEN}) WHERE rn = 1),
open_order_lines AS (
  SELECT l.order_id, h.supplier, h.ordered_on, {_key('l.sku')} AS sku, l.ordered,
         CAST(coalesce(l.received, 0) AS BIGINT) AS received
  FROM order_lines l JOIN open_headers h ON h.order_id = l.order_id)"""

LANDING_CTES = f"""
ranked_entries AS (
  SELECT *, row_number() OVER (PARTITION BY account, id ORDER BY page, position) AS rn
  FROM erp_documents),
entries AS (SELECT * EXCLUDE (rn), TRY_CAST(id AS BIGINT) AS document_id FROM ranked_entries WHERE rn = 1),
headers AS (
  SELECT account, document_id, doc_type, state, number, origin,
    CASE WHEN regexp_matches(CASE WHEN issued_at IS NOT NULL AND issued_at <> '' THEN issued_at ELSE registered_at END,
                             '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN TRY_CAST(substr(CASE WHEN issued_at IS NOT NULL AND issued_at <> '' THEN issued_at ELSE registered_at END, 1, 10) AS DATE)
    END AS date, page, position
  FROM entries),
classified_docs AS (
  SELECT account, document_id,
    CASE WHEN starts_with({_key('doc_type')}, 'NC') THEN 'return'
         WHEN ({_key('doc_type')} IN ('COT', 'TK') OR starts_with({_key('doc_type')}, 'FC')
               OR starts_with({_key('doc_type')}, 'ND'))
              AND NOT coalesce({_key('state')} IN ('ANULADO', 'CANCELADO', 'RECHAZADO'), false) THEN 'sale'
         ELSE 'ignored' END AS doc_class
  FROM entries),
details AS (
  SELECT account, document_id, detail.doc_type AS doc_type, detail.origin AS origin, detail.items AS items
  FROM entries WHERE detail IS NOT NULL),
items AS (
  SELECT x.*, x.items[x.pos + 1] AS item FROM (
    SELECT d.account, d.document_id, d.doc_type AS detail_doc_type, d.origin AS detail_origin, d.items,
           unnest(range(coalesce(len(d.items), 0))) AS pos
    FROM details d) x),
sale_lines AS (
  SELECT h.date, h.account, h.document_id, coalesce(h.number, '') AS number,
    CASE WHEN i.detail_doc_type IS NOT NULL AND i.detail_doc_type <> '' THEN i.detail_doc_type ELSE h.doc_type END
      AS doc_type,
    CASE WHEN i.detail_origin IS NOT NULL AND i.detail_origin <> '' THEN i.detail_origin
         ELSE coalesce(h.origin, '') END AS origin,
    trim(i.item.code) AS sku, coalesce(i.item.name, '') AS product_name,
    coalesce(TRY_CAST(trim(i.item.quantity) AS DOUBLE), 0) AS quantity, CAST(i.pos AS BIGINT) AS item_position
  FROM headers h JOIN classified_docs c ON c.account = h.account AND c.document_id IS NOT DISTINCT FROM h.document_id
  JOIN items i ON i.account = h.account AND i.document_id IS NOT DISTINCT FROM h.document_id
  WHERE c.doc_class = 'sale'),
sales_lines AS (
  SELECT date, account, document_id, number, doc_type, coalesce(upper(doc_type) = 'COT', false) AS is_quote,
         origin, sku, product_name, quantity, item_position
  FROM sale_lines WHERE sku IS NOT NULL AND sku <> '' AND quantity > 0),
deduped_lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY account, document_id, sku ORDER BY item_position) AS rn
    FROM sales_lines) WHERE rn = 1),
sales_batch AS (
  SELECT * FROM deduped_lines d
  WHERE NOT EXISTS (SELECT 1 FROM raw_sales r WHERE r.account = d.account AND r.document_id IS NOT DISTINCT FROM d.document_id)),
return_lines AS (
  SELECT h.date, h.account, h.document_id, {_key('h.doc_type')} AS doc_type, trim(i.item.code) AS sku,
         abs(coalesce(TRY_CAST(trim(i.item.quantity) AS DOUBLE), 0)) AS quantity
  FROM headers h JOIN classified_docs c ON c.account = h.account AND c.document_id IS NOT DISTINCT FROM h.document_id
  JOIN items i ON i.account = h.account AND i.document_id IS NOT DISTINCT FROM h.document_id
  WHERE c.doc_class = 'return' AND trim(i.item.code) <> ''
    AND coalesce(TRY_CAST(trim(i.item.quantity) AS DOUBLE), 0) <> 0)"""

STOCK_PAGE_CTES = """
stock_items AS (
  SELECT x.account, x.warehouse_id,
    CASE x.warehouse_id WHEN 101 THEN 'CENTRAL ROSALES' WHEN 102 THEN 'DEPOSITO SUR'
      WHEN 205 THEN 'PLAYA LOGISTICA' WHEN 310 THEN 'ZONA FRANCA ESTE' END AS warehouse,
    x.page, CAST(x.pos AS BIGINT) AS position, x.synced_at,
    x.items[x.pos + 1].code AS code, x.items[x.pos + 1].on_hand AS on_hand,
    x.items[x.pos + 1].reserved AS reserved, x.items[x.pos + 1].available AS available
  FROM (SELECT *, unnest(range(coalesce(len(items), 0))) AS pos FROM stock_pages
        WHERE warehouse_id IN (101, 102, 205, 310)) x),
stock_rows AS (
  SELECT account, warehouse_id, warehouse, page, position, synced_at, trim(code) AS sku,
         coalesce(TRY_CAST(trim(on_hand) AS DOUBLE), 0) AS on_hand,
         coalesce(TRY_CAST(trim(reserved) AS DOUBLE), 0) AS reserved,
         coalesce(TRY_CAST(trim(available) AS DOUBLE), 0) AS available
  FROM stock_items
  WHERE NOT (coalesce(TRY_CAST(trim(on_hand) AS DOUBLE), 0) = 0
             AND coalesce(TRY_CAST(trim(reserved) AS DOUBLE), 0) = 0))"""

INVOICE_CTES = f"""
newest_file AS (
  SELECT file_id FROM purchase_exports ORDER BY file_created DESC, file_id DESC LIMIT 1),
latest_export AS (
  SELECT file_id, row_number, warehouse, category, doc_type, invoice_number, supplier_name
  FROM purchase_exports WHERE file_id IN (SELECT file_id FROM newest_file)),
invoices AS (
  SELECT file_id, row_number, trim(invoice_number) AS invoice_number, trim(supplier_name) AS supplier
  FROM latest_export
  WHERE {_key('warehouse')} IN ('CENTRAL ROSALES', 'DEPOSITO SUR', 'PLAYA LOGISTICA', 'ZONA FRANCA ESTE')
    AND category IS NULL
    AND NOT coalesce(doc_type IN ('NCA', 'NDA', 'NCT', 'NCC', 'NCB'), false)),
new_invoices AS (
  SELECT DISTINCT i.invoice_number, i.supplier FROM invoices i
  WHERE NOT EXISTS (SELECT 1 FROM invoice_ledger l
                    WHERE l.invoice_number = i.invoice_number AND l.supplier = i.supplier))"""

RISE_CTES = f"""
yesterday AS (SELECT max(s.snapshot_date) AS d FROM stock_levels s, params p WHERE s.snapshot_date < p.as_of),
side_sums AS (
  SELECT {_key('s.sku')} AS sku,
         coalesce(sum(s.available) FILTER (WHERE s.snapshot_date = p.as_of), 0) AS stock_today,
         coalesce(sum(s.available) FILTER (WHERE s.snapshot_date = y.d), 0) AS stock_yesterday
  FROM stock_levels s, params p, yesterday y
  WHERE s.sku IS NOT NULL AND (s.snapshot_date = p.as_of OR s.snapshot_date = y.d)
  GROUP BY 1),
delta AS (
  SELECT sku, stock_today, stock_yesterday, stock_today - stock_yesterday AS gross_rise
  FROM side_sums WHERE stock_today - stock_yesterday > 0),
returned AS (
  SELECT {_key('r.sku')} AS sku, sum(r.quantity) AS returned
  FROM return_lines r, params p WHERE r.date = p.as_of - 1 GROUP BY 1),
rises AS (
  SELECT d.*, coalesce(r.returned, 0) AS returned, d.gross_rise - coalesce(r.returned, 0) AS net_rise
  FROM delta d LEFT JOIN returned r ON r.sku = d.sku
  WHERE d.gross_rise - coalesce(r.returned, 0) > 0),
delivering AS (
  SELECT o.* FROM open_order_lines o
  WHERE {_key('o.supplier')} IN (SELECT {_key('supplier')} FROM new_invoices)),
oldest AS (
  SELECT sku, arg_min(ordered, struct_pack(a := ordered_on, b := order_id)) AS units
  FROM delivering GROUP BY sku),
flags AS (
  SELECT (SELECT count(*) FROM new_invoices) > 0 AS any_invoice,
         (SELECT count(*) FROM rises) > 0 AS any_rise),
matches AS (
  SELECT o.order_id, o.sku, o.ordered_on, o.ordered, o.received, r.net_rise AS units
  FROM open_order_lines o JOIN rises r ON r.sku = o.sku, flags f
  WHERE f.any_rise AND (NOT f.any_invoice OR {_key('o.supplier')} IN (SELECT {_key('supplier')} FROM new_invoices))
  UNION ALL
  SELECT d.order_id, d.sku, d.ordered_on, d.ordered, d.received, CAST(o.units AS DOUBLE) AS units
  FROM delivering d JOIN oldest o ON o.sku = d.sku, flags f
  WHERE NOT f.any_rise AND f.any_invoice),
applied AS (
  SELECT *, CAST(trunc(least(received + units, ordered)) AS BIGINT) AS new_received,
         CAST(trunc(least(received + units, ordered)) AS BIGINT) <> received AS changed
  FROM matches)"""


SETTLE_CTES = f"""
touched AS (SELECT DISTINCT order_id FROM applied WHERE changed),
updates AS (
  SELECT order_id, sku AS sku_key, ordered, received AS received_before, max(new_received) AS new_received
  FROM applied GROUP BY ALL),
touched_lines AS (
  SELECT l.order_id, l.sku, l.product_name, l.ordered, l.net_cost,
         coalesce(u.new_received, CAST(coalesce(l.received, 0) AS BIGINT)) AS received
  FROM order_lines l
  LEFT JOIN updates u ON u.order_id = l.order_id AND u.sku_key = {_key('l.sku')}
       AND u.ordered = l.ordered AND u.received_before = CAST(coalesce(l.received, 0) AS BIGINT)
  WHERE l.order_id IN (SELECT order_id FROM touched)),
order_states AS (
  SELECT order_id,
         CASE WHEN sum(ordered) > 0 AND 20 * sum(received) >= 19 * sum(ordered) THEN 'Recibido'
              ELSE 'En camino' END AS state
  FROM touched_lines GROUP BY order_id),
settled AS (
  SELECT t.order_id, t.sku, t.product_name, t.ordered,
         CASE WHEN s.state = 'Recibido' THEN t.ordered ELSE t.received END AS received, t.net_cost, s.state
  FROM touched_lines t JOIN order_states s USING (order_id)),
ledger_rows AS (
  SELECT i.invoice_number, i.supplier, p.as_of AS processed_on, (SELECT file_id FROM newest_file) AS file_id,
         coalesce(substr((
           SELECT string_agg(DISTINCT o.order_id, ', ' ORDER BY o.order_id)
           FROM purchase_orders o
           WHERE o.order_id IN (SELECT order_id FROM touched)
             AND {_key('o.supplier')} = {_key('i.supplier')}), 1, 200), '') AS orders
  FROM new_invoices i, params p
  WHERE EXISTS (SELECT 1 FROM applied WHERE changed)),
lines_after AS (
  SELECT order_id, sku, ordered, received FROM order_lines
  WHERE order_id NOT IN (SELECT order_id FROM order_states)
  UNION ALL SELECT order_id, sku, ordered, received FROM settled),
orders_after AS (
  SELECT o.order_id, coalesce(s.state, o.state) AS state
  FROM purchase_orders o LEFT JOIN order_states s USING (order_id))"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


PLAN_COLUMNS = (
    "supplier, sku, product_name, category, stock, daily_rate, projected_rate, units_90d, "
    "direct_units_90d, bundle_units_90d, seasonal_factor, lead_time_days, safety_days, "
    "days_of_stock, units_to_order, warehouse_detail, net_cost, peak_units, peak_month, "
    "sales_rank, status, priority"
)

LANDING = _with(LANDING_CTES)
STOCK_PAGES = _with(STOCK_PAGE_CTES)
RECEIPTS = _with(PARAMS, LANDING_CTES, ORDER_CTES, INVOICE_CTES, RISE_CTES, SETTLE_CTES)

QUERIES: dict[str, str] = {
    # planning chain
    "build_purchase_plan": _chain(f"SELECT {PLAN_COLUMNS} FROM plan"),
    "build_stock_traffic_light": _chain("SELECT * FROM traffic_light"),
    "stock_traffic_light_history": _chain("SELECT * FROM traffic_light_by_day"),
    "clean_sales": _chain("SELECT * FROM staged_sales"),
    "clean_stock": _chain("SELECT * FROM staged_stock"),
    "stock_consolidated": _chain("SELECT * FROM consolidated"),
    "stock_breakdown": _chain("SELECT * FROM breakdown"),
    "stock_positive_totals": _chain("SELECT * FROM positive_totals"),
    "sales_velocity": _chain("SELECT * FROM velocity"),
    "bundle_demand": _chain("SELECT * FROM bundle"),
    "trailing_demand": _chain("SELECT * FROM trailing_units"),
    "monthly_sales": _chain("SELECT * FROM monthly"),
    "monthly_baseline": _chain("SELECT * FROM baseline"),
    "seasonal_index": _chain("SELECT * FROM seasonal"),
    "horizon_factor": _chain("SELECT * FROM horizon"),
    "prior_year_peak": _chain("SELECT * FROM peak"),
    "planning_base": _chain("SELECT * FROM base"),
    "project_replenishment": _chain(
        "SELECT sku, seasonal_factor, projected_rate, units_to_order, days_of_stock FROM projected2"
    ),
    "classify_stock_status": _chain("SELECT sku, status, priority FROM classified"),
    "supplier_sales_rank": _chain("SELECT sku, supplier, sales_rank FROM ranked"),
    "critical_shortages": _chain(
        "SELECT supplier, sku, product_name, stock, projected_rate, lead_time_days, days_of_stock, "
        "units_to_order FROM plan WHERE status = 'CRITICO'"
    ),
    "supplier_order_proposals": _chain(
        "SELECT supplier, count(*) AS lines, CAST(sum(units_to_order) AS BIGINT) AS units, "
        f"{_r('sum(units_to_order * net_cost)', 2)} AS value, "
        "count(*) FILTER (WHERE priority = 1) AS urgent_lines "
        "FROM plan WHERE units_to_order > 0 GROUP BY supplier"
    ),
    "supplier_sku_counts": _chain("SELECT supplier, count(*) AS skus FROM plan GROUP BY supplier"),
    "purchase_catalog": _chain(
        "SELECT row_number() OVER (ORDER BY priority, units_to_order DESC NULLS LAST, sku) AS position, "
        "supplier, sku, product_name, stock, units_to_order, status, priority, net_cost "
        "FROM plan WHERE supplier = 'SIN PROVEEDOR'"
    ),
    "catalog_with_on_order": _chain(
        f""", on_order AS (
  SELECT {_key('l.sku')} AS sku, CAST(sum(l.ordered - l.received) AS BIGINT) AS units_on_order
  FROM order_lines l
  WHERE l.order_id IN (SELECT order_id FROM purchase_orders WHERE state IN {OPEN})
  GROUP BY 1)
SELECT p.supplier, p.sku, p.status, p.units_to_order, coalesce(o.units_on_order, 0) AS units_on_order
FROM plan p LEFT JOIN on_order o ON o.sku = p.sku"""
    ),
    # orders
    "supplier_terms_audit": _chain(
        """
, flagged AS (
  SELECT supplier_id, supplier_name, lead_time_days, safety_days, split_part(supplier_id, '.', 1) AS supplier_key,
         array_to_string(list_filter([
           CASE WHEN lead_time_days IS NULL THEN 'missing_lead_time' END,
           CASE WHEN lead_time_days = 0 THEN 'zero_lead_time' END,
           CASE WHEN lead_time_days > 365 THEN 'lead_time_over_a_year' END,
           CASE WHEN safety_days IS NULL THEN 'missing_safety_days' END], lambda x: x IS NOT NULL), ', ') AS issues
  FROM supplier_terms),
planned AS (
  SELECT split_part(ps.supplier_id, '.', 1) AS supplier_key, count(DISTINCT b.sku) AS active_products
  FROM (SELECT DISTINCT sku FROM base) b JOIN product_sources ps ON upper(trim(ps.sku)) = b.sku
  GROUP BY 1)
SELECT f.supplier_id, f.supplier_name, f.lead_time_days, f.safety_days, f.issues,
       coalesce(p.active_products, 0) AS active_products
FROM flagged f LEFT JOIN planned p USING (supplier_key) WHERE f.issues <> ''"""
    ),
    "order_summary": f"""
WITH h AS (SELECT DISTINCT order_id, supplier, ordered_on, expected_on, state, total_units FROM purchase_orders),
l AS (SELECT order_id, count(sku) AS line_count, sum(ordered) AS units_ordered, sum(received) AS units_received
      FROM order_lines GROUP BY order_id)
SELECT h.*, coalesce(l.line_count, 0) AS line_count, CAST(l.units_ordered AS BIGINT) AS units_ordered,
       CAST(l.units_received AS BIGINT) AS units_received
FROM h LEFT JOIN l USING (order_id)""",
    "on_order_units": f"""
SELECT {_key('sku')} AS sku, CAST(sum(ordered - received) AS BIGINT) AS units_on_order
FROM order_lines WHERE order_id IN (SELECT order_id FROM purchase_orders WHERE state IN {OPEN})
GROUP BY 1""",
    "pending_order_lines": f"""
SELECT order_id, sku, product_name, ordered, received, ordered - received AS pending
FROM order_lines WHERE order_id IN (SELECT order_id FROM purchase_orders WHERE state IN {OPEN})""",
    "overdue_open_orders": f"""
WITH {PARAMS},
h AS (SELECT DISTINCT order_id, supplier, ordered_on, expected_on, state FROM purchase_orders, params
      WHERE state IN {OPEN} AND expected_on < as_of),
l AS (SELECT order_id, count(*) AS line_count, sum(greatest(ordered - coalesce(received, 0), 0)) AS units_pending
      FROM order_lines GROUP BY order_id)
SELECT h.order_id, h.supplier, h.ordered_on, h.expected_on, h.state,
       CAST(date_diff('day', h.expected_on, p.as_of) AS INTEGER) AS days_overdue,
       coalesce(l.line_count, 0) AS line_count, CAST(coalesce(l.units_pending, 0) AS BIGINT) AS units_pending
FROM h LEFT JOIN l USING (order_id), params p""",
    "colliding_order_ids": """
WITH h AS (SELECT order_id, count(*) AS headers, count(DISTINCT supplier) AS suppliers
           FROM purchase_orders GROUP BY order_id HAVING count(*) > 1)
SELECT h.order_id, h.headers, h.suppliers,
       (SELECT count(*) FROM order_lines l WHERE l.order_id = h.order_id) AS lines
FROM h""",
    # history
    "deduplicate_sales_history": """
SELECT date, account, document_id, number, doc_type, is_quote, origin, sku, product_name, quantity,
       count(*) AS copies
FROM raw_sales GROUP BY ALL""",
    "orphan_skus_all_history": """
SELECT sku, CAST(trunc(sum(quantity)) AS BIGINT) AS units_sold, count(*) AS lines,
       min(date) AS first_date, max(date) AS last_date
FROM raw_sales s WHERE sku IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.sku = s.sku)
GROUP BY sku""",
    "stock_rise_history": f"""
WITH days AS (SELECT DISTINCT snapshot_date FROM stock_levels),
pairs AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date FROM days),
sums AS (SELECT snapshot_date, {_key('sku')} AS sku, sum(available) AS available
         FROM stock_levels WHERE sku IS NOT NULL GROUP BY ALL),
rise_keys AS (SELECT p.snapshot_date, p.previous_date, s.sku FROM pairs p JOIN sums s ON s.snapshot_date = p.snapshot_date
         WHERE p.previous_date IS NOT NULL
         UNION
         SELECT p.snapshot_date, p.previous_date, s.sku FROM pairs p JOIN sums s ON s.snapshot_date = p.previous_date),
both_sides AS (
  SELECT k.snapshot_date, k.previous_date, k.sku, coalesce(t.available, 0) AS stock_today,
         coalesce(y.available, 0) AS stock_previous
  FROM rise_keys k LEFT JOIN sums t ON t.snapshot_date = k.snapshot_date AND t.sku = k.sku
  LEFT JOIN sums y ON y.snapshot_date = k.previous_date AND y.sku = k.sku)
SELECT *, stock_today - stock_previous AS gross_rise FROM both_sides WHERE stock_today - stock_previous > 0""",
    "approx_warehouse_sku_counts": f"""
SELECT snapshot_date, warehouse_id, CAST(count(DISTINCT {_key('sku')}) AS DOUBLE) AS sku_estimate,
       count(*) AS rows
FROM stock_levels GROUP BY ALL""",
    # landing
    "document_headers": LANDING + "\nSELECT * FROM headers",
    "document_details": LANDING + "\nSELECT * FROM details",
    "classify_documents": LANDING + "\nSELECT * FROM classified_docs",
    "sales_lines": LANDING + "\nSELECT * FROM sales_lines",
    "dedupe_sales_lines": LANDING + "\nSELECT * FROM deduped_lines",
    "ingest_sales_documents": LANDING + "\nSELECT * EXCLUDE (item_position) FROM sales_batch",
    "ingest_return_documents": LANDING + "\nSELECT * FROM return_lines",
    "clean_returns": LANDING
    + "\nSELECT * FROM return_lines WHERE date IS NOT NULL AND sku IS NOT NULL AND quantity > 0",
    "orphan_sku_audit": _with(PARAMS, LANDING_CTES)
    + """
SELECT p.as_of AS detected_on, b.sku, arg_min(b.product_name, struct_pack(d := b.document_id, i := b.item_position)) AS product_name,
       arg_min(b.account, struct_pack(d := b.document_id, i := b.item_position)) AS account,
       CAST(trunc(sum(b.quantity)) AS BIGINT) AS units_sold
FROM sales_batch b, params p WHERE NOT EXISTS (SELECT 1 FROM products x WHERE x.sku = b.sku)
GROUP BY p.as_of, b.sku""",
    "stock_page_items": STOCK_PAGES + "\nSELECT * FROM stock_items",
    "stock_rows": STOCK_PAGES + "\nSELECT * FROM stock_rows",
    "warehouse_load_summary": STOCK_PAGES
    + """
SELECT account, warehouse_id, count(*) AS items, count(DISTINCT upper(sku)) AS skus,
       count(*) - count(DISTINCT upper(sku)) AS duplicates_removed
FROM stock_rows GROUP BY ALL""",
    "ingest_stock_snapshot": STOCK_PAGES
    + """
SELECT CAST(timezone('UTC', synced_at) AS DATE) AS snapshot_date, synced_at, account, warehouse_id, warehouse,
       sku, on_hand, reserved, available
FROM (SELECT *, row_number() OVER (PARTITION BY account, warehouse_id, upper(sku) ORDER BY page, position) AS rn
      FROM stock_rows) WHERE rn = 1""",
    # receipts
    "latest_purchase_export": _with(INVOICE_CTES) + "\nSELECT * FROM latest_export",
    "filter_purchase_invoices": _with(INVOICE_CTES) + "\nSELECT * FROM invoices",
    "unprocessed_invoices": _with(INVOICE_CTES) + "\nSELECT * FROM new_invoices",
    "open_order_lines": _with(ORDER_CTES) + "\nSELECT * FROM open_order_lines",
    "delivering_supplier_lines": RECEIPTS + "\nSELECT * FROM delivering",
    "stock_delta": RECEIPTS + "\nSELECT * FROM delta",
    "net_stock_rises": RECEIPTS + "\nSELECT * FROM rises",
    "match_receipts": RECEIPTS + "\nSELECT * FROM matches",
    "apply_receipts_each": RECEIPTS
    + "\nSELECT order_id, sku, ordered, received, new_received, changed FROM applied",
    "apply_receipts_fifo": RECEIPTS
    + """
SELECT order_id, sku, ordered, received,
       CAST(trunc(received + least(greatest(ordered - received, 0),
                 greatest(units - coalesce(sum(greatest(ordered - received, 0)) OVER (
                     PARTITION BY sku ORDER BY ordered_on, order_id, ordered, received
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0))) AS BIGINT) AS new_received
FROM matches""",
    "settle_orders": RECEIPTS + "\nSELECT order_id, sku, ordered, received, state FROM settled",
    "record_invoices": RECEIPTS + "\nSELECT * FROM ledger_rows",
    "detect_receipts": RECEIPTS
    + """
SELECT l.order_id, l.sku, l.ordered, l.received, o.state
FROM lines_after l LEFT JOIN orders_after o USING (order_id)""",
    "quality_gate_checks": _with(PARAMS, LANDING_CTES)
    + """,
stg_sales AS (SELECT * FROM raw_sales WHERE date IS NOT NULL AND sku IS NOT NULL AND quantity > 0),
stg_stock AS (SELECT s.* FROM stock_levels s, params p WHERE s.snapshot_date = p.as_of AND s.sku IS NOT NULL AND s.available > 0),
stg_returns AS (SELECT * FROM return_lines WHERE date IS NOT NULL AND sku IS NOT NULL AND quantity > 0),
checks AS (
  SELECT 'stg_sales' AS model, 'document_id' AS column_name, count(*) FILTER (WHERE document_id IS NULL) AS failing_rows FROM stg_sales
  UNION ALL SELECT 'stg_sales', 'sku', count(*) FILTER (WHERE sku IS NULL) FROM stg_sales
  UNION ALL SELECT 'stg_sales', 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM stg_sales
  UNION ALL SELECT 'stg_stock', 'sku', count(*) FILTER (WHERE sku IS NULL) FROM stg_stock
  UNION ALL SELECT 'stg_stock', 'available', count(*) FILTER (WHERE available IS NULL) FROM stg_stock
  UNION ALL SELECT 'stg_returns', 'sku', count(*) FILTER (WHERE sku IS NULL) FROM stg_returns
  UNION ALL SELECT 'stg_returns', 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM stg_returns)
SELECT model, column_name, failing_rows, failing_rows = 0 AS passed FROM checks""",
}


def load(name: str) -> str:
    """The reference SQL of one job."""
    return QUERIES[name]


def load_all() -> dict[str, str]:
    """Job name -> reference SQL, for every job that has one."""
    return dict(QUERIES)
