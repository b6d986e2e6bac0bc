"""SQL fragments (DuckDB dialect) for the check queries that restate the jobs in SQL.

They restate the purchase-JSON, date and label rules in SQL so that tests can
check the Spark jobs against an independent engine.
"""

# The purchase text as strict JSON; NULL when it is not one JSON object.
PURCHASE_JSON = (
    "CASE WHEN json_valid(purchase_history) AND json_type(purchase_history) = 'OBJECT' "
    "THEN purchase_history::JSON END"
)

INT_TYPES = "('UBIGINT', 'BIGINT')"
NUM_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE')"


def json_double(j: str, path: str) -> str:
    return f"CASE WHEN json_type({j}, '{path}') IN {NUM_TYPES} THEN CAST(json_extract({j}, '{path}') AS DOUBLE) END"


def json_int(j: str, path: str, sql_type: str = "BIGINT") -> str:
    return f"CASE WHEN json_type({j}, '{path}') IN {INT_TYPES} THEN TRY_CAST(json_extract({j}, '{path}') AS {sql_type}) END"


def json_text(j: str, path: str) -> str:
    return f"CASE WHEN json_type({j}, '{path}') = 'VARCHAR' THEN json_extract_string({j}, '{path}') END"


# Items of each record: (rec.*, item_pos, item_id) for records whose items is a
# non-empty array.  Use as a FROM clause over a relation with a column j.
def items_from(relation: str) -> str:
    return (
        f"(SELECT r.*, p.item_pos, {json_int('p.e', '$.id')} AS item_id FROM "
        f"(SELECT *, CASE WHEN json_type(j, '$.items') = 'ARRAY' THEN json_extract(j, '$.items') END AS items_json FROM {relation}) r, "
        "LATERAL (SELECT g.i AS item_pos, json_extract(r.items_json, '$[' || g.i || ']') AS e "
        "FROM range(0, CAST(coalesce(json_array_length(r.items_json), 0) AS BIGINT)) g(i)) p)"
    )


PARSED_RECORDS = f"(SELECT *, {PURCHASE_JSON} AS j FROM user_records)"

# Date named by a registration text, as the library reads it.
DATE_OF = (
    "CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}(-[0-9]{{1,2}}(-[0-9]{{1,2}}([ T].*)?)?)?') "
    "THEN TRY_CAST(CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}') THEN trim({c}) || '-01-01' "
    "WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{1,2}}') THEN trim({c}) || '-01' "
    "ELSE regexp_extract(trim({c}), '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') END AS DATE) END"
)


def date_of(c: str) -> str:
    return DATE_OF.format(c=c)


def utc_date(ts: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({ts}) / 86400000000.0) AS INTEGER))"


def hash_unit(label: str, q: str = "", seed: int = 42) -> str:
    """SQL for the label draw h of a row; ``q`` qualifies the columns (such as 'i.')."""
    text = (
        f"'{seed}|{label}|' || CAST({q}id AS VARCHAR) || '|' "
        f"|| coalesce(CAST(epoch_us({q}timestamp) AS VARCHAR), 'null') "
        f"|| '|' || CAST({q}item_pos AS VARCHAR)"
    )
    return f"(CAST(('0x' || substr(md5({text}), 1, 8)) AS UBIGINT) / 4294967296.0)"


def payment(q: str = "") -> str:
    return (
        "(['cash', 'WeChat', 'Alipay', 'credit card', 'other'])"
        f"[CAST(floor(5 * {hash_unit('payment_method', q)}) AS INTEGER) + 1]"
    )


def status(q: str = "") -> str:
    h = hash_unit("purchase_status", q)
    return f"CASE WHEN {h} < 0.1 THEN '已退款' WHEN {h} < 0.2 THEN '部分退款' ELSE '未退款' END"


PROVINCE = (
    "CASE WHEN chinese_address IS NULL THEN NULL WHEN strpos(chinese_address, '省') > 0 "
    "THEN substr(chinese_address, 1, strpos(chinese_address, '省')) ELSE '' END"
)

# The purchase facts, as flattening defines them.
FACTS = (
    "(SELECT i.id, i.timestamp, i.user_name, i.email, i.gender, i.age, i.income, i.credit_score, "
    "i.is_active, i.registration_date, i.chinese_address, i.item_pos, i.item_id, c.category, c.price, "
    "coalesce(m.main_category, '其他') AS main_category, "
    f"{payment('i.')} AS payment_method, {utc_date('i.timestamp')} AS purchase_date, "
    f"{status('i.')} AS purchase_status "
    f"FROM {items_from(PARSED_RECORDS)} i "
    "LEFT JOIN (SELECT p.id AS product_id, p.category, p.price FROM "
    "(SELECT unnest(products) AS p FROM product_catalog)) c ON i.item_id = c.product_id "
    "LEFT JOIN category_map m ON c.category = m.leaf_category)"
)
