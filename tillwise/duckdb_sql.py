"""What the jobs return, stated as plain SQL for DuckDB over the same tables.

The tests run these statements with the input tables registered as views
under their own names and compare the rows with the Spark jobs.  They are
written for clarity, not speed: they state the rules, not the plan.

DuckDB lower-cases U+0130 (capital I with dot above) to a plain 'i', while
Spark and the Unicode default case mapping give 'i' followed by U+0307; the
statements map that one letter explicitly so both engines fold keys alike.
"""

from __future__ import annotations


def _lower(expr: str) -> str:
    return f"lower(replace({expr}, 'İ', 'i̇'))"


SALES_LINES_CTE = f"""
live_lines AS (SELECT DISTINCT * FROM order_lines WHERE line_deleted = 0),
live_headers AS (SELECT DISTINCT * FROM order_headers WHERE line_deleted = 0),
priced_lines AS (
  SELECT l.line_id, l.source_db, b.branch_name AS store,
         CAST(h.order_ts - INTERVAL 6 HOUR AS DATE) AS business_date,
         CAST(hour(h.order_ts) AS INTEGER) AS hour,
         h.order_key AS check_id,
         CASE WHEN h.order_type_code IN (1, 2, 3, 4) THEN 'Alacarte'
              WHEN h.order_type_code = 5 THEN 'Package' ELSE 'Undefined' END AS order_type,
         l.menu_item_text AS product,
         l.quantity,
         CAST(l.extended_price AS DOUBLE)
           * coalesce(CASE WHEN CAST(h.sub_total AS DOUBLE) <> 0
                           THEN CAST(h.amount_due AS DOUBLE) / CAST(h.sub_total AS DOUBLE) END,
                      0.0) AS sales,
         l.line_ts, l.synced_at, l.extended_price
  FROM live_lines l
  JOIN live_headers h ON l.source_db = h.source_db AND l.order_key = h.order_key
  JOIN branches b ON l.branch_id = b.branch_id
)"""

CONSOLIDATED_CTE = """
consolidated AS (
  SELECT store, order_type, business_date, product, check_id, hour,
         coalesce(sum(quantity), 0.0) AS quantity, coalesce(sum(sales), 0.0) AS sales
  FROM priced_lines
  WHERE store IS NOT NULL AND order_type IS NOT NULL AND business_date IS NOT NULL
    AND product IS NOT NULL AND check_id IS NOT NULL AND hour IS NOT NULL
  GROUP BY store, order_type, business_date, product, check_id, hour
)"""

EFFECTIVE_MAPS_CTE = f"""
first_alias AS (
  SELECT * FROM (
    SELECT {_lower('old_name')} AS match_key, position, old_name, new_name,
           row_number() OVER (PARTITION BY {_lower('old_name')} ORDER BY position) AS rn
    FROM alias_rules
    WHERE old_name IS NOT NULL AND old_name <> '' AND new_name IS NOT NULL AND new_name <> '')
  WHERE rn = 1
),
first_menu AS (
  SELECT * FROM (
    SELECT {_lower('product')} AS match_key, position, product, product_type, category,
           product_group, detail,
           row_number() OVER (PARTITION BY {_lower('product')} ORDER BY position) AS rn
    FROM menu_catalog WHERE product IS NOT NULL)
  WHERE rn = 1
),
first_store AS (
  SELECT * FROM (
    SELECT {_lower('store')} AS match_key, position, store, region, own_fr,
           row_number() OVER (PARTITION BY {_lower('store')} ORDER BY position) AS rn
    FROM store_directory WHERE store IS NOT NULL)
  WHERE rn = 1
)"""

ENRICHED_CTE = f"""
renamed AS (
  SELECT c.*, coalesce(a.new_name, c.product) AS new_product
  FROM consolidated c LEFT JOIN first_alias a ON a.match_key = {_lower('c.product')}
),
enriched AS (
  SELECT r.store, r.order_type, r.business_date, r.product AS sold_as, r.check_id, r.hour,
         r.new_product AS product, r.quantity, r.sales,
         m.product_type, m.category, m.product_group, m.detail, s.own_fr, s.region
  FROM renamed r
  LEFT JOIN first_menu m ON m.match_key = {_lower('r.new_product')}
  LEFT JOIN first_store s ON s.match_key = {_lower('r.store')}
)"""

CHECKS_CTE = """
check_heads AS (
  SELECT check_id, store, order_type, business_date, hour, own_fr, region FROM (
    SELECT *, row_number() OVER (
      PARTITION BY check_id
      ORDER BY store NULLS FIRST, order_type NULLS FIRST, business_date NULLS FIRST,
               hour NULLS FIRST, own_fr NULLS FIRST, region NULLS FIRST) AS rn
    FROM enriched)
  WHERE rn = 1
),
check_sums AS (
  SELECT check_id,
    coalesce(sum(CASE WHEN product_type = 'Visitor' THEN quantity END), 0.0) AS visitor,
    coalesce(sum(CASE WHEN product_type = 'Beverage' THEN quantity END), 0.0) AS beverage,
    coalesce(sum(CASE WHEN product_type = 'Starter' THEN quantity END), 0.0) AS starter,
    coalesce(sum(CASE WHEN product_type = 'Other' THEN quantity END), 0.0) AS other,
    coalesce(sum(CASE WHEN product_type = 'Soup' THEN quantity END), 0.0) AS soup,
    coalesce(sum(CASE WHEN product_type = 'Dessert' THEN quantity END), 0.0) AS dessert,
    coalesce(sum(CASE WHEN product_type = 'Hot Drink' THEN quantity END), 0.0) AS hot_drink,
    coalesce(sum(sales), 0.0) AS sales
  FROM enriched GROUP BY check_id
),
all_checks AS (
  SELECT h.check_id, h.store, h.order_type, h.business_date, h.hour, h.own_fr, h.region,
         s.visitor, s.beverage, s.starter, s.other, s.soup, s.dessert, s.hot_drink, s.sales
  FROM check_heads h JOIN check_sums s USING (check_id)
)"""

WITH_SALES = "WITH " + SALES_LINES_CTE
WITH_CONSOLIDATED = WITH_SALES + "," + CONSOLIDATED_CTE
WITH_ENRICHED = WITH_CONSOLIDATED + "," + EFFECTIVE_MAPS_CTE + "," + ENRICHED_CTE
WITH_CHECKS = WITH_ENRICHED + "," + CHECKS_CTE

SALES_LINES_SQL = WITH_SALES + """
SELECT line_id, source_db, store, business_date, hour, check_id, order_type, product,
       quantity, sales
FROM priced_lines"""

CONSOLIDATE_LINES_SQL = WITH_CONSOLIDATED + "\nSELECT * FROM consolidated"

EFFECTIVE_ALIAS_RULES_SQL = ("WITH " + EFFECTIVE_MAPS_CTE
                             + "\nSELECT match_key, position, old_name, new_name FROM first_alias")

EFFECTIVE_MENU_CATALOG_SQL = ("WITH " + EFFECTIVE_MAPS_CTE + """
SELECT match_key, position, product, product_type, category, product_group, detail
FROM first_menu""")

EFFECTIVE_STORE_DIRECTORY_SQL = ("WITH " + EFFECTIVE_MAPS_CTE
                                 + "\nSELECT match_key, position, store, region, own_fr "
                                   "FROM first_store")

ENRICHED_LINES_SQL = WITH_ENRICHED + "\nSELECT * FROM enriched"

UNMATCHED_PRODUCTS_SQL = WITH_ENRICHED + f"""
SELECT DISTINCT product FROM enriched
WHERE product IS NOT NULL
  AND {_lower('product')} NOT IN (SELECT match_key FROM first_menu)"""

CLASSIFIED_FILTER = """
WHERE product IS NOT NULL AND product_type IS NOT NULL AND category IS NOT NULL
  AND product_group IS NOT NULL AND detail IS NOT NULL AND own_fr IS NOT NULL
  AND order_type IS NOT NULL"""

PRODUCT_SEGMENT_SALES_SQL = WITH_ENRICHED + """
SELECT product, product_type, category, product_group, detail, own_fr, order_type,
       sum(quantity) AS quantity, sum(sales) AS sales
FROM enriched""" + CLASSIFIED_FILTER + """
GROUP BY product, product_type, category, product_group, detail, own_fr, order_type"""


def _mix_measure(own: str | None, order_type: str, measure: str) -> str:
    own_cond = f" AND own_fr = '{own}'" if own else ""
    return (f"coalesce(sum(CASE WHEN order_type = '{order_type}'{own_cond} "
            f"THEN {measure} END), 0.0)")


_MIX_COLUMNS = ",\n       ".join(
    f"{_mix_measure(own_label, type_label, measure)} AS {own}_{type_name}_{measure}"
    for measure in ("quantity", "sales")
    for type_name, type_label in (("alacarte", "Alacarte"), ("package", "Package"))
    for own, own_label in (("own", "OWN"), ("fr", "FR"), ("total", None)))

PRODUCT_MIX_SQL = WITH_ENRICHED + f"""
SELECT product, product_type, category, product_group, detail,
       {_MIX_COLUMNS}
FROM enriched""" + CLASSIFIED_FILTER + """
GROUP BY product, product_type, category, product_group, detail"""

STORE_PRODUCT_SALES_SQL = WITH_ENRICHED + """
SELECT product, order_type, product_type, category, product_group, detail, store,
       min(own_fr) AS own_fr, sum(quantity) AS quantity, sum(sales) AS sales
FROM enriched""" + CLASSIFIED_FILTER + """ AND store IS NOT NULL
GROUP BY product, order_type, product_type, category, product_group, detail, store"""

CHECKS_SQL = WITH_CHECKS + "\nSELECT * FROM all_checks"

CHECK_BASKETS_SQL = WITH_ENRICHED + """
SELECT check_id, product, min(product_type) AS product_type, min(category) AS category,
       min(product_group) AS product_group, min(detail) AS detail,
       sum(quantity) AS quantity, sum(sales) AS sales
FROM enriched GROUP BY check_id, product"""

_STORE_OWNER = "arg_min_null(own_fr, check_id) AS own_fr"

STORE_CHANNEL_TOTALS_SQL = WITH_CHECKS + f"""
SELECT store, {_STORE_OWNER},
       coalesce(sum(CASE WHEN order_type = 'Alacarte' THEN sales END), 0.0) AS alacarte_sales,
       coalesce(sum(CASE WHEN order_type = 'Package' THEN sales END), 0.0) AS package_sales,
       coalesce(sum(CASE WHEN order_type = 'Alacarte' THEN visitor END), 0.0)
         AS alacarte_visitors,
       coalesce(sum(CASE WHEN order_type = 'Package' THEN visitor END), 0.0) AS package_visitors
FROM all_checks GROUP BY store"""

STORE_DAYS_AND_CHECKS_SQL = WITH_CHECKS + """
SELECT store, order_type, count(DISTINCT business_date) AS days_open, count(*) AS check_count
FROM all_checks WHERE order_type IN ('Alacarte', 'Package')
GROUP BY store, order_type"""



def _store_base(by: str = "") -> str:
    return WITH_CHECKS + f""",
store_base AS (
  SELECT {by}store, {_STORE_OWNER},
    count(DISTINCT CASE WHEN order_type = 'Alacarte' THEN business_date END)
      AS alacarte_days_open,
    count(DISTINCT CASE WHEN order_type = 'Package' THEN business_date END)
      AS package_days_open,
    count(DISTINCT CASE WHEN order_type IN ('Alacarte', 'Package') THEN business_date END)
      AS any_days_open,
    coalesce(sum(CASE WHEN order_type = 'Alacarte' THEN sales END), 0.0) AS alacarte_sales,
    coalesce(sum(CASE WHEN order_type = 'Package' THEN sales END), 0.0) AS package_sales,
    coalesce(sum(CASE WHEN order_type = 'Alacarte' THEN visitor END), 0.0)
      AS alacarte_visitors,
    coalesce(sum(CASE WHEN order_type = 'Package' THEN visitor END), 0.0) AS package_visitors,
    count(*) FILTER (WHERE order_type = 'Alacarte') AS alacarte_check_count,
    count(*) FILTER (WHERE order_type = 'Package') AS package_check_count
  FROM all_checks GROUP BY {"year, month, " if by else ""}store
)"""


def _store_summary(corrected: bool, by: str = "") -> str:
    if corrected:
        daily = ("CASE WHEN any_days_open > 0 THEN (alacarte_visitors + package_visitors)"
                 " / any_days_open ELSE 0.0 END")
        total_checks = "alacarte_check_count + package_check_count"
    else:
        daily = ("CASE WHEN alacarte_days_open > 0 THEN (alacarte_visitors + package_visitors)"
                 " / alacarte_days_open END")
        total_checks = ("CASE WHEN alacarte_check_count + package_check_count <> 0"
                        " THEN alacarte_check_count + package_check_count END")
    return _store_base(by) + f"""
SELECT {"year, month, " if by else ""}own_fr, alacarte_days_open, package_days_open, store,
  CASE WHEN alacarte_days_open <> 0 THEN alacarte_visitors / alacarte_days_open ELSE 0.0 END
    AS daily_alacarte_visitor,
  CASE WHEN package_days_open <> 0 THEN package_visitors / package_days_open ELSE 0.0 END
    AS daily_package_visitor,
  CAST({daily} AS DOUBLE) AS daily_visitors,
  alacarte_sales, package_sales, alacarte_sales + package_sales AS total_sales,
  alacarte_visitors, package_visitors, alacarte_visitors + package_visitors AS total_visitors,
  alacarte_check_count, package_check_count,
  CAST({total_checks} AS BIGINT) AS total_check_count,
  CASE WHEN alacarte_check_count <> 0 THEN alacarte_visitors / alacarte_check_count ELSE 0.0 END
    AS alacarte_visitors_per_check_count,
  CASE WHEN package_check_count <> 0 THEN package_visitors / package_check_count ELSE 0.0 END
    AS package_visitors_per_check_count,
  coalesce(CASE WHEN ({total_checks}) <> 0
           THEN (alacarte_visitors + package_visitors) / ({total_checks}) END, 0.0)
    AS total_visitors_per_check_count
FROM store_base"""


STORE_SUMMARY_SQL = _store_summary(False)
STORE_SUMMARY_CORRECTED_SQL = _store_summary(True)

SOUP_BEVERAGE_ATTACH_RATE_SQL = WITH_CHECKS + """
SELECT visitor, count(*) FILTER (WHERE soup > 0) AS soup_checks,
       count(*) FILTER (WHERE soup > 0 AND beverage > 0) AS soup_and_beverage,
       CASE WHEN count(*) FILTER (WHERE soup > 0) > 0
            THEN 100.0 * count(*) FILTER (WHERE soup > 0 AND beverage > 0)
                 / count(*) FILTER (WHERE soup > 0)
            ELSE 0.0 END AS attach_pct
FROM all_checks GROUP BY visitor"""


def _visitor_summary(corrected: bool) -> str:
    def perc(cond: str) -> str:
        return (f"CASE WHEN count(*) FILTER (WHERE {cond} AND soup > 0) > 0 THEN 100.0 * "
                f"count(*) FILTER (WHERE {cond} AND soup > 0 AND beverage > 0) / "
                f"count(*) FILTER (WHERE {cond} AND soup > 0) ELSE 0.0 END")
    rows = []
    for k in range(5):
        rows.append((k, f"{k} Visitors", f"visitor = {k}", perc(f"visitor = {k}")))
    rows.append((5, "4+ Visitors", "visitor > 4",
                 perc("visitor > 4") if corrected else perc("visitor = 5")))
    rows.append((6, "Total", "TRUE", perc("TRUE") if corrected else "0.0"))
    selects = []
    for idx, label, cond, pct in rows:
        selects.append(f"""
SELECT {idx} AS idx, '{label}' AS visitor_count,
  coalesce(sum(visitor) FILTER (WHERE {cond}), 0.0) AS visitors,
  coalesce(sum(beverage) FILTER (WHERE {cond}), 0.0) AS beverage,
  coalesce(sum(starter) FILTER (WHERE {cond}), 0.0) AS starter,
  coalesce(sum(dessert) FILTER (WHERE {cond}), 0.0) AS dessert,
  coalesce(sum(soup) FILTER (WHERE {cond}), 0.0) AS soup,
  coalesce(sum(hot_drink) FILTER (WHERE {cond}), 0.0) AS hot_drink,
  CAST({pct} AS DOUBLE) AS soup_beverage_perc
FROM all_checks""")
    return WITH_CHECKS + """
SELECT visitor_count, visitors, beverage, starter, dessert, soup, hot_drink, soup_beverage_perc
FROM (""" + "\nUNION ALL".join(selects) + ") ORDER BY idx"


VISITOR_SUMMARY_SQL = _visitor_summary(False)
VISITOR_SUMMARY_CORRECTED_SQL = _visitor_summary(True)

_DAY_GROUP = ("CASE WHEN isodow(business_date) <= 4 THEN 'Weekday' "
              "WHEN isodow(business_date) = 5 THEN 'Friday' ELSE 'Weekend' END")

HOURLY_VISITORS_BY_TYPE_SQL = WITH_CHECKS + f"""
SELECT {_DAY_GROUP} AS day_group, order_type, hour, sum(visitor) AS visitor
FROM all_checks GROUP BY ALL"""

HOURLY_VISITORS_SQL = WITH_CHECKS + f"""
SELECT {_DAY_GROUP} AS day_group, order_type, hour, sum(visitor) AS visitor
FROM all_checks GROUP BY ALL
UNION ALL
SELECT {_DAY_GROUP} AS day_group, 'Total' AS order_type, hour, sum(visitor) AS visitor
FROM all_checks GROUP BY ALL"""

MAPPING_TABLE_ISSUES_SQL = f"""
WITH sheet AS (
  SELECT 'alias_rules' AS map_table, position, old_name AS key_text, new_name FROM alias_rules
  UNION ALL
  SELECT 'menu_catalog', position, product, NULL FROM menu_catalog
  UNION ALL
  SELECT 'store_directory', position, store, NULL FROM store_directory
),
keyed AS (
  SELECT *, {_lower('key_text')} AS mk,
         min(position) OVER (PARTITION BY map_table, {_lower('key_text')}) AS first_pos
  FROM sheet WHERE key_text IS NOT NULL AND key_text <> ''
)
SELECT map_table, position, 'blank_key' AS issue, key_text FROM sheet
WHERE key_text IS NULL OR key_text = ''
UNION ALL
SELECT map_table, position, 'blank_target', key_text FROM sheet
WHERE map_table = 'alias_rules' AND (new_name IS NULL OR new_name = '')
UNION ALL
SELECT map_table, position, 'shadowed', key_text FROM keyed WHERE position > first_pos
UNION ALL
SELECT map_table, position, 'padded_key', key_text FROM sheet
WHERE regexp_matches(key_text, '^[ \\t]|[ \\t]$')
UNION ALL
SELECT map_table, position, 'chained', key_text FROM sheet
WHERE map_table = 'alias_rules' AND new_name IS NOT NULL
  AND {_lower('new_name')} IN (SELECT {_lower('old_name')} FROM alias_rules
                              WHERE old_name IS NOT NULL)"""

# Query name -> statement, for every job whose result SQL can state.
QUERY_SQL = {
    "sales_lines": SALES_LINES_SQL,
    "consolidate_lines": CONSOLIDATE_LINES_SQL,
    "effective_alias_rules": EFFECTIVE_ALIAS_RULES_SQL,
    "effective_menu_catalog": EFFECTIVE_MENU_CATALOG_SQL,
    "effective_store_directory": EFFECTIVE_STORE_DIRECTORY_SQL,
    "enriched_lines": ENRICHED_LINES_SQL,
    "unmatched_products": UNMATCHED_PRODUCTS_SQL,
    "product_segment_sales": PRODUCT_SEGMENT_SALES_SQL,
    "product_mix": PRODUCT_MIX_SQL,
    "store_product_sales": STORE_PRODUCT_SALES_SQL,
    "checks": CHECKS_SQL,
    "check_baskets": CHECK_BASKETS_SQL,
    "store_channel_totals": STORE_CHANNEL_TOTALS_SQL,
    "store_days_and_checks": STORE_DAYS_AND_CHECKS_SQL,
    "store_summary": STORE_SUMMARY_SQL,
    "store_summary_corrected": STORE_SUMMARY_CORRECTED_SQL,
    "soup_beverage_attach_rate": SOUP_BEVERAGE_ATTACH_RATE_SQL,
    "visitor_summary": VISITOR_SUMMARY_SQL,
    "visitor_summary_corrected": VISITOR_SUMMARY_CORRECTED_SQL,
    "hourly_visitors_by_type": HOURLY_VISITORS_BY_TYPE_SQL,
    "hourly_visitors": HOURLY_VISITORS_SQL,
    "mapping_table_issues": MAPPING_TABLE_ISSUES_SQL,
}

# ---------------------------------------------------------------- data quality

DUPLICATE_LINE_ROWS_SQL = """
WITH versions AS (SELECT source_db, line_id, count(*) AS n FROM order_lines GROUP BY ALL),
     per_line AS (SELECT source_db, line_id, count(*) AS n FROM order_lines
                  GROUP BY source_db, line_id),
     distinct_versions AS (
       SELECT source_db, line_id, count(*) AS v FROM (SELECT DISTINCT * FROM order_lines)
       GROUP BY source_db, line_id)
SELECT p.source_db, p.line_id, p.n AS copies, d.v = 1 AS identical
FROM per_line p JOIN distinct_versions d USING (source_db, line_id)
WHERE p.n > 1"""

ORPHAN_ORDER_LINES_SQL = """
SELECT DISTINCT l.source_db, l.line_id, l.order_key, l.branch_id, l.line_ts, l.extended_price
FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM order_headers h
                  WHERE h.source_db = l.source_db AND h.order_key = l.order_key)"""

UNKNOWN_BRANCH_LINES_SQL = """
SELECT branch_id, count(*) AS lines, min(line_ts) AS first_line_ts, max(line_ts) AS last_line_ts,
       coalesce(sum(extended_price), 0)::DECIMAL(28, 2) AS price
FROM (SELECT DISTINCT * FROM order_lines)
WHERE branch_id NOT IN (SELECT branch_id FROM branches)
GROUP BY branch_id"""

CROSS_SOURCE_KEY_COLLISIONS_SQL = WITH_SALES + """,
h AS (SELECT DISTINCT order_key, source_db, order_ts FROM order_headers),
both_dbs AS (
  SELECT m.order_key, m.order_ts AS main_order_ts, g.order_ts AS legacy_order_ts
  FROM h m JOIN h g ON m.order_key = g.order_key
  WHERE m.source_db = 'pos_main' AND g.source_db = 'pos_legacy'),
merged AS (SELECT check_id, count(*) AS n FROM priced_lines GROUP BY check_id)
SELECT b.order_key, b.main_order_ts, b.legacy_order_ts, coalesce(m.n, 0) AS merged_lines
FROM both_dbs b LEFT JOIN merged m ON m.check_id = b.order_key"""

HEADER_SUBTOTAL_MISMATCH_SQL = """
WITH h AS (SELECT DISTINCT source_db, order_key, sub_total FROM order_headers
           WHERE line_deleted = 0),
     l AS (SELECT DISTINCT source_db, line_id, order_key, extended_price FROM order_lines
           WHERE line_deleted = 0 AND extended_price IS NOT NULL),
     t AS (SELECT source_db, order_key, sum(extended_price) AS lines_total FROM l GROUP BY ALL),
     j AS (SELECT h.source_db, h.order_key, h.sub_total,
                  coalesce(t.lines_total, 0)::DECIMAL(28, 2) AS lines_total
           FROM h LEFT JOIN t USING (source_db, order_key))
SELECT source_db, order_key, sub_total, lines_total,
       (sub_total - lines_total)::DECIMAL(29, 2) AS difference
FROM j WHERE sub_total <> lines_total"""

LATE_SYNCED_LINES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
     d AS (SELECT branch_id, year(line_ts)::INTEGER AS year, month(line_ts)::INTEGER AS month,
                  (epoch_us(synced_at) - epoch_us(line_ts)) / 3600000000.0 AS delay FROM l)
SELECT branch_id, year, month, count(*) AS lines, count(*) FILTER (WHERE delay > 24) AS late_lines,
       max(delay) AS max_delay_hours
FROM d GROUP BY ALL"""

CROSS_DAY_LINES_SQL = WITH_SALES + """
SELECT source_db, line_id, check_id, store, business_date,
       CAST(line_ts - INTERVAL 6 HOUR AS DATE) AS line_business_date, line_ts, sales
FROM priced_lines
WHERE CAST(line_ts - INTERVAL 6 HOUR AS DATE) <> business_date"""

VOID_AND_COMP_RATE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT l.branch_id, year(line_ts)::INTEGER AS year, month(line_ts)::INTEGER AS month,
       b.branch_name, count(*) AS lines,
       count(*) FILTER (WHERE line_deleted = 1) AS deleted_lines,
       count(*) FILTER (WHERE quantity < 0) AS negative_lines,
       count(*) FILTER (WHERE quantity > 0 AND extended_price = 0) AS comp_lines,
       count(*) FILTER (WHERE line_deleted = 1) / count(*) AS deleted_rate
FROM l JOIN branches b ON l.branch_id = b.branch_id
GROUP BY l.branch_id, year, month, b.branch_name"""

DISCOUNT_BY_STORE_MONTH_SQL = WITH_SALES + """,
g AS (SELECT store, year(business_date)::INTEGER AS year, month(business_date)::INTEGER AS month,
             coalesce(sum(CAST(extended_price AS DOUBLE)), 0.0) AS gross,
             coalesce(sum(sales), 0.0) AS net
      FROM priced_lines GROUP BY ALL)
SELECT store, year, month, gross, net, gross - net AS discount,
       CASE WHEN gross <> 0 THEN (gross - net) / gross END AS discount_rate
FROM g"""

MENU_PRICE_HISTORY_SQL = WITH_SALES + """
SELECT product, year(business_date)::INTEGER AS year, month(business_date)::INTEGER AS month,
       count(*) AS lines,
       min(CAST(extended_price AS DOUBLE) / quantity) AS min_unit_price,
       max(CAST(extended_price AS DOUBLE) / quantity) AS max_unit_price
FROM priced_lines WHERE quantity > 0 AND extended_price > 0
GROUP BY ALL"""

STORES_MISSING_FROM_DIRECTORY_SQL = WITH_SALES + "," + EFFECTIVE_MAPS_CTE + f"""
SELECT store, count(*) AS lines, coalesce(sum(sales), 0.0) AS sales
FROM priced_lines
WHERE {_lower('store')} NOT IN (SELECT match_key FROM first_store)
GROUP BY store"""

PRODUCT_ALIAS_USAGE_SQL = WITH_ENRICHED + f""",
fired AS (SELECT {_lower('sold_as')} AS match_key, count(*) AS n, sum(quantity) AS q
          FROM enriched GROUP BY ALL)
SELECT a.position, a.old_name, a.new_name, coalesce(f.n, 0) AS rows_renamed,
       coalesce(f.q, 0.0) AS quantity
FROM first_alias a LEFT JOIN fired f USING (match_key)"""

# ---------------------------------------------------------------- the stores' export

_TOKENS = "('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', 'n/a')"


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END"


EXPORT_PARSED_CTE = f"""
ex AS (
  SELECT *, {_tok('store')} AS t_store, {_tok('business_date')} AS t_date,
         {_tok('hour')} AS t_hour, {_tok('check_id')} AS t_check,
         {_tok('order_type')} AS t_type, {_tok('product')} AS t_product,
         {_tok('quantity')} AS t_qty, {_tok('sales')} AS t_sales
  FROM pos_export
),
ex_typed AS (
  SELECT *,
    CASE WHEN regexp_matches(t_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
         THEN try_strptime(t_date, '%Y-%m-%d')::DATE END AS p_date,
    CASE WHEN regexp_matches(t_hour, '^[0-9]+(\\.0+)?$')
          AND try_cast(t_hour AS DOUBLE) BETWEEN 0 AND 23
         THEN try_cast(t_hour AS DOUBLE)::INTEGER END AS p_hour,
    CASE WHEN regexp_matches(t_qty, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN try_cast(t_qty AS DOUBLE) END AS p_qty,
    CASE WHEN regexp_matches(t_sales, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN try_cast(t_sales AS DOUBLE) END AS p_sales
  FROM ex
),
ex_checked AS (
  SELECT *,
    CASE WHEN t_date IS NOT NULL AND p_date IS NULL THEN 'bad_date'
         WHEN t_hour IS NOT NULL AND p_hour IS NULL THEN 'bad_hour'
         WHEN t_qty IS NOT NULL AND p_qty IS NULL THEN 'bad_quantity'
         WHEN t_sales IS NOT NULL AND p_sales IS NULL THEN 'bad_sales' END AS reason
  FROM ex_typed
),
accepted AS (
  SELECT t_store AS store, p_date AS business_date, p_hour AS hour, t_check AS check_id,
         t_type AS order_type, t_product AS product, p_qty AS quantity, p_sales AS sales
  FROM ex_checked WHERE reason IS NULL
)"""

INGEST_POS_EXPORT_SQL = "WITH " + EXPORT_PARSED_CTE + "\nSELECT * FROM accepted"

EXPORT_REJECTS_SQL = "WITH " + EXPORT_PARSED_CTE + """
SELECT store, business_date, hour, check_id, order_type, product, quantity, sales, reason
FROM ex_checked WHERE reason IS NOT NULL"""

EXPORT_REPEATED_ROWS_SQL = """
SELECT store, business_date, hour, check_id, order_type, product, quantity, sales,
       count(*) AS copies
FROM pos_export GROUP BY ALL HAVING count(*) > 1"""

CHECK_ID_SHARED_BY_STORES_SQL = "WITH " + EXPORT_PARSED_CTE + """
SELECT check_id, count(DISTINCT store) AS stores, count(*) AS lines, min(store) AS first_store
FROM accepted WHERE check_id IS NOT NULL
GROUP BY check_id HAVING count(DISTINCT store) > 1"""

EXPORT_CHECKS_SQL = ("WITH " + EXPORT_PARSED_CTE + ",\npriced_lines AS (SELECT * FROM accepted),"
                     + CONSOLIDATED_CTE + "," + EFFECTIVE_MAPS_CTE + "," + ENRICHED_CTE + ","
                     + CHECKS_CTE + "\nSELECT * FROM all_checks")

# ---------------------------------------------------------------- trends over checks

_YM = "year(business_date)::INTEGER AS year, month(business_date)::INTEGER AS month"

DAILY_STORE_FLASH_SQL = WITH_CHECKS + """
SELECT store, business_date, count(*) AS checks, sum(visitor) AS visitors, sum(sales) AS sales,
       count(*) FILTER (WHERE order_type = 'Package') AS package_checks
FROM all_checks GROUP BY ALL"""

AVERAGE_CHECK_VALUE_SQL = WITH_CHECKS + f"""
SELECT store, {_YM}, order_type, count(*) AS checks, sum(sales) AS sales,
       sum(sales) / count(*) AS avg_check, sum(visitor) AS visitors,
       CASE WHEN sum(visitor) <> 0 THEN sum(sales) / sum(visitor) END AS avg_per_visitor
FROM all_checks GROUP BY ALL"""

PARTY_SIZE_DISTRIBUTION_SQL = WITH_CHECKS + """
SELECT order_type,
       CASE WHEN visitor > 4 THEN '4+' WHEN visitor IN (0, 1, 2, 3, 4)
            THEN CAST(CAST(visitor AS INTEGER) AS VARCHAR) ELSE 'other' END AS party_size,
       count(*) AS checks, sum(sales) AS sales, sum(sales) / count(*) AS avg_check
FROM all_checks GROUP BY ALL"""

PEAK_HOUR_PER_STORE_SQL = WITH_CHECKS + """,
hv AS (SELECT store, hour, sum(visitor) AS visitors FROM all_checks GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY store ORDER BY visitors DESC, hour) AS rn,
                  sum(visitors) OVER (PARTITION BY store) AS total FROM hv)
SELECT store, hour AS peak_hour, visitors,
       CASE WHEN total <> 0 THEN visitors / total END AS share
FROM ranked WHERE rn = 1"""

_DAY_GROUP_CHECKS = WITH_CHECKS + f""",
dg AS (SELECT *, {_DAY_GROUP} AS day_group FROM all_checks)"""

HOURLY_VISITORS_DAILY_AVERAGE_SQL = _DAY_GROUP_CHECKS + """,
v AS (SELECT store, day_group, hour, sum(visitor) AS visitors FROM dg GROUP BY ALL),
d AS (SELECT store, day_group, count(DISTINCT business_date) AS trading_days FROM dg GROUP BY ALL)
SELECT v.store, v.day_group, v.hour, d.trading_days, v.visitors,
       v.visitors / d.trading_days AS avg_visitors
FROM v JOIN d USING (store, day_group)"""

_STORE_MONTHS = WITH_CHECKS + f""",
sm AS (SELECT store, {_YM}, count(*) AS checks, sum(sales) AS sales FROM all_checks GROUP BY ALL),
smi AS (SELECT *, year * 12 + month - 1 AS idx FROM sm)"""

STORE_MONTH_GROWTH_SQL = _STORE_MONTHS + """
SELECT a.store, a.year, a.month, a.checks, a.sales, p.sales AS prev_sales,
       CASE WHEN p.sales <> 0 THEN a.sales / p.sales - 1 END AS growth
FROM smi a LEFT JOIN smi p ON p.store = a.store AND p.idx = a.idx - 1"""

SAME_STORE_SALES_GROWTH_SQL = _STORE_MONTHS + """
SELECT a.year, a.month, count(*) AS stores, sum(a.sales) AS sales,
       sum(p.sales) AS sales_year_before,
       CASE WHEN sum(p.sales) <> 0 THEN sum(a.sales) / sum(p.sales) - 1 END AS growth
FROM smi a JOIN smi p ON p.store = a.store AND p.idx = a.idx - 12
GROUP BY a.year, a.month"""

_STORE_DAYS = WITH_CHECKS + """,
sd AS (SELECT store, business_date, count(*) AS checks, sum(visitor) AS visitors,
              sum(sales) AS sales FROM all_checks GROUP BY ALL)"""

ROLLING_7DAY_VISITORS_SQL = _STORE_DAYS + """
SELECT a.store, a.business_date, sum(b.visitors) AS visitors_7d,
       count(*)::INTEGER AS days_traded_7d
FROM sd a JOIN sd b ON a.store = b.store
  AND b.business_date BETWEEN a.business_date - INTERVAL 6 DAY AND a.business_date
GROUP BY a.store, a.business_date"""

MONTH_TO_DATE_SALES_SQL = _STORE_DAYS + """
SELECT a.store, a.business_date, a.sales AS day_sales, sum(b.sales) AS mtd_sales,
       sum(b.checks) AS mtd_checks
FROM sd a JOIN sd b ON a.store = b.store
  AND date_trunc('month', b.business_date) = date_trunc('month', a.business_date)
  AND b.business_date <= a.business_date
GROUP BY a.store, a.business_date, a.sales"""

STORE_TRADING_GAPS_SQL = WITH_CHECKS + """,
days AS (SELECT DISTINCT store, business_date FROM all_checks),
lagged AS (SELECT store, business_date,
                  lag(business_date) OVER (PARTITION BY store ORDER BY business_date) AS prev
           FROM days)
SELECT store, CAST(prev + INTERVAL 1 DAY AS DATE) AS gap_start,
       CAST(business_date - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(date_diff('day', prev, business_date) - 1 AS INTEGER) AS days
FROM lagged WHERE date_diff('day', prev, business_date) - 1 >= 3"""

PRODUCT_MONTH_TREND_SQL = WITH_ENRICHED + f""",
pm AS (SELECT product, {_YM}, sum(quantity) AS quantity, sum(sales) AS sales
       FROM enriched GROUP BY ALL),
pmi AS (SELECT *, year * 12 + month - 1 AS idx FROM pm)
SELECT a.product, a.year, a.month, a.quantity, a.sales, p.quantity AS prev_quantity
FROM pmi a LEFT JOIN pmi p ON p.product = a.product AND p.idx = a.idx - 1"""

TOP_PRODUCTS_PER_STORE_SQL = WITH_ENRICHED + """,
sp AS (SELECT store, product, sum(quantity) AS quantity, sum(sales) AS sales
       FROM enriched GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY store ORDER BY quantity DESC, product) AS rk
      FROM sp)
SELECT store, rk::INTEGER AS rank, product, quantity, sales FROM r WHERE rk <= 5"""

REGION_CATEGORY_MIX_SQL = WITH_ENRICHED + f""",
rc AS (SELECT region, category, {_YM}, sum(quantity) AS quantity, sum(sales) AS sales
       FROM enriched WHERE region IS NOT NULL AND category IS NOT NULL GROUP BY ALL)
SELECT region, category, year, month, quantity, sales,
       CASE WHEN sum(sales) OVER (PARTITION BY region, year, month) <> 0
            THEN sales / sum(sales) OVER (PARTITION BY region, year, month) END AS share
FROM rc"""

OWNERSHIP_MONTH_COMPARISON_SQL = WITH_CHECKS + f"""
SELECT own_fr, {_YM}, count(DISTINCT store) AS stores, count(*) AS checks,
       sum(visitor) AS visitors, sum(sales) AS sales, sum(sales) / count(*) AS avg_check,
       sum(visitor) / count(*) AS visitors_per_check
FROM all_checks GROUP BY ALL"""

STORE_ANOMALY_DAYS_SQL = _STORE_DAYS + """,
st AS (SELECT *, avg(sales) OVER w AS mean_sales, stddev_pop(sales) OVER w AS std_sales,
              count(*) OVER w AS n
       FROM sd WINDOW w AS (PARTITION BY store, isodow(business_date)))
SELECT store, business_date, sales, mean_sales, std_sales,
       (sales - mean_sales) / std_sales AS z
FROM st WHERE n >= 8 AND std_sales > 0 AND abs((sales - mean_sales) / std_sales) > 3"""

_TYPE_PAIRS = [(a, b) for a in ("Visitor", "Beverage", "Starter", "Other", "Soup", "Dessert",
                                "Hot Drink")
               for b in ("Visitor", "Beverage", "Starter", "Other", "Soup", "Dessert",
                         "Hot Drink") if a != b]
_TYPE_COL = {"Visitor": "visitor", "Beverage": "beverage", "Starter": "starter",
             "Other": "other", "Soup": "soup", "Dessert": "dessert", "Hot Drink": "hot_drink"}

TYPE_ATTACH_MATRIX_SQL = WITH_CHECKS + ",\npairs(base_type, attached_type) AS (VALUES " + ", ".join(
    f"('{a}', '{b}')" for a, b in _TYPE_PAIRS) + """),
flags AS (
  SELECT """ + ", ".join(f"{c} > 0 AS has_{c}" for c in _TYPE_COL.values()) + """ FROM all_checks)
SELECT p.base_type, p.attached_type,
  """ + "\n".join(
    ["(SELECT count(*) FROM flags WHERE CASE p.base_type "
     + " ".join(f"WHEN '{t}' THEN has_{c}" for t, c in _TYPE_COL.items()) + " END) AS base_checks,"]
) + """
  (SELECT count(*) FROM flags WHERE (CASE p.base_type """ + " ".join(
    f"WHEN '{t}' THEN has_{c}" for t, c in _TYPE_COL.items()) + """ END)
     AND (CASE p.attached_type """ + " ".join(
    f"WHEN '{t}' THEN has_{c}" for t, c in _TYPE_COL.items()) + """ END)) AS both_checks
FROM pairs p"""

TYPE_ATTACH_MATRIX_SQL = ("SELECT base_type, attached_type, base_checks, both_checks, "
                          "CASE WHEN base_checks > 0 THEN 100.0 * both_checks / base_checks "
                          "ELSE 0.0 END AS attach_pct FROM (" + TYPE_ATTACH_MATRIX_SQL + ")")

_BASKETS = WITH_CHECKS + """,
baskets AS (SELECT check_id, product, sum(quantity) AS quantity FROM enriched GROUP BY ALL)"""

BASKET_SIZE_DISTRIBUTION_SQL = _BASKETS + """,
sizes AS (SELECT check_id, count(*) FILTER (WHERE quantity > 0)::INTEGER AS basket_size
          FROM baskets GROUP BY check_id)
SELECT c.order_type, coalesce(s.basket_size, 0) AS basket_size, count(*) AS checks,
       sum(c.sales) AS sales, sum(c.sales) / count(*) AS avg_sales
FROM all_checks c LEFT JOIN sizes s USING (check_id)
GROUP BY ALL"""

PRODUCT_PAIR_AFFINITY_SQL = _BASKETS + """,
held AS (SELECT check_id, product FROM baskets WHERE quantity > 0),
n AS (SELECT count(*) AS n FROM all_checks),
singles AS (SELECT product, count(*) AS c FROM held GROUP BY product),
pairs AS (SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_checks
          FROM held a JOIN held b ON a.check_id = b.check_id AND a.product < b.product
          GROUP BY ALL HAVING count(*) >= 50)
SELECT p.product_a, p.product_b, p.pair_checks, sa.c AS checks_a, sb.c AS checks_b,
       p.pair_checks / n.n AS support, p.pair_checks / sa.c AS confidence_ab,
       p.pair_checks / sb.c AS confidence_ba,
       p.pair_checks * n.n / (sa.c * sb.c) AS lift
FROM pairs p JOIN singles sa ON sa.product = p.product_a
JOIN singles sb ON sb.product = p.product_b, n"""

QUERY_SQL.update({
    "duplicate_line_rows": DUPLICATE_LINE_ROWS_SQL,
    "orphan_order_lines": ORPHAN_ORDER_LINES_SQL,
    "unknown_branch_lines": UNKNOWN_BRANCH_LINES_SQL,
    "cross_source_key_collisions": CROSS_SOURCE_KEY_COLLISIONS_SQL,
    "header_subtotal_mismatch": HEADER_SUBTOTAL_MISMATCH_SQL,
    "late_synced_lines": LATE_SYNCED_LINES_SQL,
    "cross_day_lines": CROSS_DAY_LINES_SQL,
    "void_and_comp_rate": VOID_AND_COMP_RATE_SQL,
    "discount_by_store_month": DISCOUNT_BY_STORE_MONTH_SQL,
    "menu_price_history": MENU_PRICE_HISTORY_SQL,
    "stores_missing_from_directory": STORES_MISSING_FROM_DIRECTORY_SQL,
    "product_alias_usage": PRODUCT_ALIAS_USAGE_SQL,
    "ingest_pos_export": INGEST_POS_EXPORT_SQL,
    "export_rejects": EXPORT_REJECTS_SQL,
    "export_repeated_rows": EXPORT_REPEATED_ROWS_SQL,
    "check_id_shared_by_stores": CHECK_ID_SHARED_BY_STORES_SQL,
    "export_checks": EXPORT_CHECKS_SQL,
    "daily_store_flash": DAILY_STORE_FLASH_SQL,
    "average_check_value": AVERAGE_CHECK_VALUE_SQL,
    "party_size_distribution": PARTY_SIZE_DISTRIBUTION_SQL,
    "peak_hour_per_store": PEAK_HOUR_PER_STORE_SQL,
    "hourly_visitors_daily_average": HOURLY_VISITORS_DAILY_AVERAGE_SQL,
    "store_month_growth": STORE_MONTH_GROWTH_SQL,
    "same_store_sales_growth": SAME_STORE_SALES_GROWTH_SQL,
    "rolling_7day_visitors": ROLLING_7DAY_VISITORS_SQL,
    "month_to_date_sales": MONTH_TO_DATE_SALES_SQL,
    "store_trading_gaps": STORE_TRADING_GAPS_SQL,
    "product_month_trend": PRODUCT_MONTH_TREND_SQL,
    "top_products_per_store": TOP_PRODUCTS_PER_STORE_SQL,
    "region_category_mix": REGION_CATEGORY_MIX_SQL,
    "ownership_month_comparison": OWNERSHIP_MONTH_COMPARISON_SQL,
    "store_anomaly_days": STORE_ANOMALY_DAYS_SQL,
    "type_attach_matrix": TYPE_ATTACH_MATRIX_SQL,
    "basket_size_distribution": BASKET_SIZE_DISTRIBUTION_SQL,
    "product_pair_affinity": PRODUCT_PAIR_AFFINITY_SQL,
})

# ---------------------------------------------------------------- one business month (June 2023)

_JUNE_2023 = """
WHERE line_ts BETWEEN TIMESTAMP '2023-06-01 00:00:00' AND TIMESTAMP '2023-07-02 00:00:00'
  AND year(business_date) = 2023 AND month(business_date) = 6"""

MONTHLY_EXTRACT_SQL = SALES_LINES_SQL + _JUNE_2023

MONTH_EXTRACT_AS_OF_SQL = (SALES_LINES_SQL + _JUNE_2023
                           + "\n  AND synced_at <= TIMESTAMP '2023-07-02 06:00:00'")

ENRICH_SALES_SQL = (WITH_SALES + ",\nmonth_lines AS (SELECT * FROM priced_lines" + _JUNE_2023
                    + ")," + CONSOLIDATED_CTE.replace("FROM priced_lines", "FROM month_lines")
                    + "," + EFFECTIVE_MAPS_CTE + "," + ENRICHED_CTE + "\nSELECT * FROM enriched")

LATE_LINE_RESTATEMENT_SQL = WITH_SALES + """,
final AS (
  SELECT *, date_trunc('month', business_date) AS m0 FROM priced_lines
  WHERE line_ts BETWEEN CAST(date_trunc('month', business_date) AS TIMESTAMP)
                    AND CAST(date_trunc('month', business_date) + INTERVAL 1 MONTH
                             + INTERVAL 1 DAY AS TIMESTAMP)),
flagged AS (
  SELECT *, synced_at > CAST(m0 + INTERVAL 1 MONTH + INTERVAL 1 DAY AS TIMESTAMP)
                        + INTERVAL 6 HOUR AS late
  FROM final)
SELECT year(business_date)::INTEGER AS year, month(business_date)::INTEGER AS month, store,
       count(*) FILTER (WHERE late) AS late_lines,
       coalesce(sum(coalesce(sales, 0.0)) FILTER (WHERE NOT late), 0.0) AS closed_sales,
       coalesce(sum(coalesce(sales, 0.0)), 0.0) AS final_sales,
       coalesce(sum(coalesce(sales, 0.0)), 0.0)
         - coalesce(sum(coalesce(sales, 0.0)) FILTER (WHERE NOT late), 0.0) AS late_sales
FROM flagged GROUP BY ALL HAVING count(*) FILTER (WHERE late) > 0"""

# ---------------------------------------------------------------- streaming results

STREAM_CLEAN_ORDER_LINES_SQL = "SELECT DISTINCT * FROM order_lines"

STREAM_SALES_LINES_SQL = SALES_LINES_SQL

STREAM_HOURLY_STORE_VISITORS_SQL = WITH_SALES + "," + EFFECTIVE_MAPS_CTE + f""",
typed AS (
  SELECT p.*, m.product_type FROM priced_lines p
  LEFT JOIN first_alias a ON a.match_key = {_lower('p.product')}
  LEFT JOIN first_menu m ON m.match_key = {_lower('coalesce(a.new_name, p.product)')})
SELECT store, business_date, hour,
       coalesce(sum(quantity) FILTER (WHERE product_type = 'Visitor'), 0.0) AS visitors,
       count(*) AS lines
FROM typed GROUP BY ALL"""

STREAM_DAILY_FLASH_CUTOFF_SQL = WITH_SALES + """,
flagged AS (
  SELECT *, synced_at <= CAST(business_date + INTERVAL 1 DAY AS TIMESTAMP) + INTERVAL 54 HOUR
         AS on_time
  FROM priced_lines)
SELECT store, business_date, count(*) FILTER (WHERE on_time) AS lines,
       coalesce(sum(sales) FILTER (WHERE on_time), 0.0) AS sales,
       count(*) FILTER (WHERE NOT on_time) AS late_lines
FROM flagged GROUP BY ALL"""

STREAM_UNMATCHED_PRODUCT_ALERTS_SQL = WITH_SALES + "," + EFFECTIVE_MAPS_CTE + f""",
renamed_lines AS (
  SELECT p.*, coalesce(a.new_name, p.product) AS new_product FROM priced_lines p
  LEFT JOIN first_alias a ON a.match_key = {_lower('p.product')}),
missing AS (
  SELECT * FROM renamed_lines
  WHERE {_lower('new_product')} NOT IN (SELECT match_key FROM first_menu)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY new_product
                               ORDER BY synced_at, source_db, line_id) AS rn,
         count(*) OVER (PARTITION BY new_product) AS n
  FROM missing)
SELECT new_product AS product, synced_at AS first_synced_at, store AS first_store, n AS lines
FROM ranked WHERE rn = 1"""

STREAM_SYNC_LAG_MONITOR_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT branch_id, date_trunc('hour', synced_at) AS sync_hour, count(*) AS lines,
       max(epoch_us(synced_at) - epoch_us(line_ts)) // 1000000 AS max_delay_s,
       count(*) FILTER (WHERE epoch_us(synced_at) - epoch_us(line_ts) > 3600000000) AS over_1h
FROM l GROUP BY ALL"""

QUERY_SQL.update({
    "monthly_extract": MONTHLY_EXTRACT_SQL,
    "month_extract_as_of": MONTH_EXTRACT_AS_OF_SQL,
    "enrich_sales": ENRICH_SALES_SQL,
    "late_line_restatement": LATE_LINE_RESTATEMENT_SQL,
    "stream_clean_order_lines": STREAM_CLEAN_ORDER_LINES_SQL,
    "stream_sales_lines": STREAM_SALES_LINES_SQL,
    "stream_hourly_store_visitors": STREAM_HOURLY_STORE_VISITORS_SQL,
    "stream_daily_flash_cutoff": STREAM_DAILY_FLASH_CUTOFF_SQL,
    "stream_unmatched_product_alerts": STREAM_UNMATCHED_PRODUCT_ALERTS_SQL,
    "stream_sync_lag_monitor": STREAM_SYNC_LAG_MONITOR_SQL,
})

# ---------------------------------------------------------------- store channel and daypart mix

ORDER_TYPE_MIX_SQL = WITH_CHECKS + f""",
per_type AS (SELECT store, {_YM}, order_type, count(*) AS checks, sum(sales) AS sales
             FROM all_checks GROUP BY ALL)
SELECT store, year, month, order_type, checks, sales,
       checks / sum(checks) OVER w AS check_share,
       CASE WHEN sum(sales) OVER w <> 0 THEN sales / sum(sales) OVER w END AS sales_share
FROM per_type WINDOW w AS (PARTITION BY store, year, month)"""

DAYPART_SALES_SQL = WITH_CHECKS + f"""
SELECT store, {_YM},
       CASE WHEN hour BETWEEN 6 AND 10 THEN 'breakfast' WHEN hour BETWEEN 11 AND 14 THEN 'lunch'
            WHEN hour BETWEEN 15 AND 17 THEN 'afternoon' WHEN hour BETWEEN 18 AND 21 THEN 'dinner'
            ELSE 'late' END AS daypart,
       count(*) AS checks, sum(visitor) AS visitors, sum(sales) AS sales
FROM all_checks GROUP BY ALL"""

QUERY_SQL.update({"order_type_mix": ORDER_TYPE_MIX_SQL, "daypart_sales": DAYPART_SALES_SQL})

# ---------------------------------------------------------------- month close and menu

MONTH_CLOSE_RECONCILIATION_SQL = "WITH " + EFFECTIVE_MAPS_CTE + f""",
lines AS (SELECT DISTINCT * FROM order_lines),
headers AS (SELECT DISTINCT * FROM order_headers),
joined AS (
  SELECT l.*, h.order_key AS header_key, h.line_deleted AS header_deleted, h.amount_due, h.sub_total, b.branch_name,
         CAST(coalesce(h.order_ts, l.line_ts) - INTERVAL 6 HOUR AS DATE) AS business_date,
         coalesce(a.new_name, l.menu_item_text) AS product
  FROM lines l
  LEFT JOIN headers h ON h.source_db = l.source_db AND h.order_key = l.order_key
  LEFT JOIN branches b ON b.branch_id = l.branch_id
  LEFT JOIN first_alias a ON a.match_key = {_lower('l.menu_item_text')}),
judged AS (
  SELECT j.*, CASE
    WHEN header_key IS NULL THEN 'no_header'
    WHEN coalesce(line_deleted, 1) <> 0 OR coalesce(header_deleted, 1) <> 0 THEN 'deleted'
    WHEN branch_name IS NULL THEN 'unknown_branch'
    WHEN menu_item_text IS NULL THEN 'no_product'
    WHEN line_ts < date_trunc('month', business_date)
      OR line_ts > date_trunc('month', business_date) + INTERVAL 1 MONTH + INTERVAL 1 DAY THEN 'outside_window'
    WHEN m.match_key IS NULL THEN 'unmatched_product'
    WHEN s.own_fr IS NULL OR m.product_type IS NULL OR m.category IS NULL OR m.product_group IS NULL
      OR m.detail IS NULL THEN 'not_in_mixes'
    ELSE 'reported' END AS outcome
  FROM joined j
  LEFT JOIN first_menu m ON m.match_key = {_lower('j.product')}
  LEFT JOIN first_store s ON s.match_key = {_lower('j.branch_name')})
SELECT {_YM}, outcome, count(*) AS lines, CAST(coalesce(sum(extended_price), 0) AS DECIMAL(28,2)) AS price,
       coalesce(sum(CASE WHEN outcome NOT IN ('no_header', 'deleted', 'unknown_branch') AND sub_total <> 0
                THEN CAST(extended_price AS DOUBLE) * CAST(amount_due AS DOUBLE) / CAST(sub_total AS DOUBLE) END),
                0.0) AS sales
FROM judged GROUP BY ALL"""

STORE_MONTH_SCORECARD_SQL = f"""
WITH summary AS ({_store_summary(False, _YM + ", ")}),
""" + EFFECTIVE_MAPS_CTE + f""",
wide AS (SELECT s.store, s.year, s.month, f.region, CAST(COLUMNS(s.* EXCLUDE (store, year, month, own_fr)) AS DOUBLE)
         FROM summary s LEFT JOIN first_store f ON f.match_key = {_lower('s.store')}),
long AS (FROM wide UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (store, year, month, region)))))
SELECT store, year, month, measure, region, value,
       median(value) OVER (PARTITION BY year, month, measure) AS chain_median,
       CASE WHEN region IS NOT NULL
            THEN median(value) OVER (PARTITION BY year, month, measure, region) END AS region_median
FROM long"""

SALES_CHANGE_DRIVERS_SQL = WITH_ENRICHED + f""",
m AS (SELECT store, {_YM}, {_lower('product')} AS product, sum(quantity) AS q, sum(sales) AS s
      FROM enriched GROUP BY ALL),
both_years AS (
  SELECT coalesce(n.store, p.store) AS store, coalesce(n.year, p.year + 1) AS year, coalesce(n.month, p.month) AS month,
         n.product AS now, p.product AS before, n.q AS q1, n.s AS s1, p.q AS q0, p.s AS s0
  FROM m n FULL JOIN m p
    ON n.store = p.store AND n.year = p.year + 1 AND n.month = p.month AND n.product = p.product),
sums AS (
  SELECT store, year, month, coalesce(sum(s0), 0.0) AS prev_sales, coalesce(sum(s1), 0.0) AS sales,
         coalesce(sum(s0) FILTER (WHERE q0 > 0 AND q1 > 0), 0.0) AS kept_prev_sales,
         coalesce(sum(q1 * s0 / q0) FILTER (WHERE q0 > 0 AND q1 > 0), 0.0) AS kept_sales_at_old_prices,
         coalesce(sum(s1) FILTER (WHERE q0 > 0 AND q1 > 0), 0.0) AS kept_sales
  FROM both_years GROUP BY store, year, month HAVING count(now) > 0 AND count(before) > 0)
SELECT *, CASE WHEN kept_sales_at_old_prices <> 0 THEN kept_sales / kept_sales_at_old_prices END AS price_index,
       CASE WHEN kept_prev_sales <> 0 THEN kept_sales_at_old_prices / kept_prev_sales END AS volume_index
FROM sums"""

MENU_ENGINEERING_MATRIX_SQL = WITH_ENRICHED + f""",
p AS (SELECT {_YM}, {_lower('product')} AS product, category, sum(quantity) AS quantity, sum(sales) AS sales
      FROM enriched WHERE category IS NOT NULL GROUP BY ALL HAVING sum(quantity) > 0),
c AS (SELECT *, quantity / sum(quantity) OVER w AS share, sales / quantity AS net_price,
             sum(sales) OVER w / sum(quantity) OVER w AS category_price, 0.7 / count(*) OVER w AS fair
      FROM p WINDOW w AS (PARTITION BY year, month, category)),
f AS (SELECT *, share >= fair OR abs(share - fair) < 0.00001 * greatest(share, fair) AS popular,
             net_price >= category_price OR abs(net_price - category_price)
               < 0.00001 * greatest(abs(net_price), abs(category_price)) AS dear FROM c)
SELECT year, month, product, category, quantity, sales, share, net_price, category_price,
       CASE WHEN popular AND dear THEN 'star' WHEN popular THEN 'plowhorse' WHEN dear THEN 'puzzle' ELSE 'dog' END
         AS quadrant
FROM f"""

COMP_AND_VOID_BY_PRODUCT_SQL = "WITH " + EFFECTIVE_MAPS_CTE + f""",
l AS (SELECT DISTINCT o.*, {_lower('coalesce(a.new_name, o.menu_item_text)')} AS product
      FROM order_lines o LEFT JOIN first_alias a ON a.match_key = {_lower('o.menu_item_text')}
      WHERE o.branch_id IN (SELECT branch_id FROM branches))
SELECT year(line_ts)::INTEGER AS year, month(line_ts)::INTEGER AS month, product, count(*) AS lines,
       count(*) FILTER (WHERE quantity > 0 AND extended_price = 0) AS comp_lines,
       coalesce(sum(quantity) FILTER (WHERE quantity > 0 AND extended_price = 0), 0.0) AS comp_quantity,
       count(*) FILTER (WHERE quantity < 0) AS void_lines,
       CAST(coalesce(sum(extended_price) FILTER (WHERE quantity < 0), 0) AS DECIMAL(28,2)) AS void_price,
       count(*) FILTER (WHERE quantity > 0 AND extended_price = 0) / count(*) AS comp_rate,
       count(*) FILTER (WHERE quantity < 0) / count(*) AS void_rate
FROM l GROUP BY ALL"""

PEAK_OPEN_ORDERS_SQL = WITH_SALES + """,
o AS (SELECT p.source_db, p.check_id, p.store, p.business_date, h.order_ts AS opened,
             max(greatest(h.order_ts, p.line_ts)) AS closed
      FROM priced_lines p JOIN live_headers h ON h.source_db = p.source_db AND h.order_key = p.check_id
      GROUP BY ALL),
n AS (SELECT a.store, a.business_date, a.opened AS ts, count(*) AS is_open
      FROM (SELECT DISTINCT store, business_date, opened FROM o) a
      JOIN o b ON a.store = b.store AND a.business_date = b.business_date AND a.opened BETWEEN b.opened AND b.closed
      GROUP BY ALL)
SELECT n.store, n.business_date, any_value(t.orders) AS orders, max(n.is_open) AS peak_orders,
       first(n.ts ORDER BY n.is_open DESC, n.ts) AS peak_ts
FROM n JOIN (SELECT store, business_date, count(*) AS orders FROM o GROUP BY ALL) t
  ON t.store = n.store AND t.business_date = n.business_date
GROUP BY n.store, n.business_date"""

STREAM_MISSING_HEADER_ALERTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
h AS (SELECT DISTINCT * FROM header_syncs),
f AS (SELECT source_db, order_key, min(synced_at) AS first_synced_at,
             first(branch_id ORDER BY synced_at, line_id) AS branch_id
      FROM l GROUP BY ALL)
SELECT f.source_db, f.order_key, f.branch_id, f.first_synced_at, count(*) AS lines,
       CAST(sum(coalesce(l.extended_price, 0)) AS DECIMAL(28,2)) AS price, h.synced_at AS header_synced_at
FROM f JOIN l ON l.source_db = f.source_db AND l.order_key = f.order_key
             AND l.synced_at <= f.first_synced_at + INTERVAL 24 HOUR
LEFT JOIN h ON h.source_db = f.source_db AND h.order_key = f.order_key
WHERE (h.synced_at IS NULL OR h.synced_at > f.first_synced_at + INTERVAL 24 HOUR)
  AND f.first_synced_at + INTERVAL 24 HOUR < (SELECT max(synced_at) FROM header_syncs)
GROUP BY f.source_db, f.order_key, f.branch_id, f.first_synced_at, h.synced_at"""

QUERY_SQL.update({
    "peak_open_orders": PEAK_OPEN_ORDERS_SQL,
    "stream_missing_header_alerts": STREAM_MISSING_HEADER_ALERTS_SQL,
    "month_close_reconciliation": MONTH_CLOSE_RECONCILIATION_SQL,
    "store_month_scorecard": STORE_MONTH_SCORECARD_SQL,
    "sales_change_drivers": SALES_CHANGE_DRIVERS_SQL,
    "menu_engineering_matrix": MENU_ENGINEERING_MATRIX_SQL,
    "comp_and_void_by_product": COMP_AND_VOID_BY_PRODUCT_SQL,
})
