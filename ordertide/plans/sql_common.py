"""Shared pieces of the checking statements, written for DuckDB.

The statements beside each job restate what it returns from scratch, over
tables registered as views under their own names (``order_messages``,
``order_drafts``, ``key_candidates``, ``partition_routes``,
``topic_partitions``).  They share the payload rules: a value is an order
only when it is a JSON object; ``order_id`` must be a JSON integer within
32 bits; ``customer_id`` is a string, or a number kept as its digits;
``amount`` is any JSON number; ``timestamp`` is an ISO-8601 string
(zone-less means UTC, offsets applied) or an integer of epoch seconds.
Anything else is null.  Time buckets use epoch arithmetic, so no statement
depends on the DuckDB session's time zone.
"""

from __future__ import annotations

# Messages with decoded key and value and the four payload fields.
PARSED_MESSAGES = """
WITH raw AS (
  SELECT partition, "offset", topic, "timestamp" AS send_time, key AS key_bytes, value AS value_bytes,
         CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS key,
         CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS v
  FROM order_messages
), valid AS (
  SELECT *, coalesce(json_valid(v), false) AS is_json FROM raw
), obj AS (
  SELECT *, coalesce(json_type(CASE WHEN is_json THEN v END) = 'OBJECT', false) AS is_object FROM valid
), typed AS (
  SELECT *,
    json_type(ov, '$.order_id') AS t_oid,
    json_type(ov, '$.customer_id') AS t_cid,
    json_type(ov, '$.amount') AS t_amt,
    json_type(ov, '$.timestamp') AS t_ts
  FROM (SELECT *, CASE WHEN is_object THEN v END AS ov FROM obj)
)
SELECT partition, "offset", topic, send_time, key_bytes, value_bytes, key, v, is_object,
  CASE WHEN t_oid IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(ov, '$.order_id') AS INTEGER) END AS order_id,
  CASE WHEN t_cid = 'VARCHAR' THEN json_extract_string(ov, '$.customer_id')
       WHEN t_cid IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(ov, '$.customer_id')::VARCHAR END AS customer_id,
  CASE WHEN t_amt IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(try_cast(json_extract_string(ov, '$.amount') AS DOUBLE))
       THEN try_cast(json_extract_string(ov, '$.amount') AS DOUBLE) END AS amount,
  CASE WHEN t_ts = 'VARCHAR' THEN try_cast(json_extract_string(ov, '$.timestamp') || CASE WHEN regexp_matches(json_extract_string(ov, '$.timestamp'), '(Z|[+-]\\d\\d:\\d\\d)$') THEN '' ELSE '+00:00' END AS TIMESTAMPTZ)
       WHEN t_ts IN ('BIGINT', 'UBIGINT') THEN to_timestamp(try_cast(json_extract_string(ov, '$.timestamp') AS BIGINT)) END AS event_time
FROM typed
"""


def with_parsed(body: str) -> str:
    return f"WITH parsed AS ({PARSED_MESSAGES})\n{body}"


def bucket(expr: str, seconds: int) -> str:
    """Start of the epoch-aligned bucket of ``seconds`` holding a time, in any session zone."""
    return f"to_timestamp((epoch_us({expr}) // {seconds * 1_000_000}) * {seconds})"


def murmur2_sql(blob: str, seed: int = 123) -> str:
    """Unsigned 32-bit MurmurHash2 of a BLOB expression, as a DuckDB expression.

    Bytes are read from the hex text; lambdas bind intermediate values so
    each mixing step is written once.
    """
    m = 0x5BD1E995

    def byte(j: str) -> str:
        return f"('0x' || substr(hx, 2*({j})+1, 2))::BIGINT"

    def mul(x: str) -> str:
        return f"((({x}) * {m}) & 4294967295)"

    word = f"({byte('4*i')} + ({byte('4*i+1')} << 8) + ({byte('4*i+2')} << 16) + ({byte('4*i+3')} << 24))"
    kmix = f"list_transform([{mul(word)}], lambda k1: {mul('xor(k1, k1 >> 24)')})[1]"
    body = (f"list_reduce(list_transform(range(n // 4), lambda i: {kmix}), "
            f"lambda h, k: xor({mul('h')}, k), xor({seed}::BIGINT, n))")
    tail = (f"CASE n % 4 WHEN 1 THEN {byte('n-1')} WHEN 2 THEN {byte('n-2')} + ({byte('n-1')} << 8) "
            f"WHEN 3 THEN {byte('n-3')} + ({byte('n-2')} << 8) + ({byte('n-1')} << 16) ELSE 0 END")
    ht = f"list_transform([{body}], lambda hb: CASE WHEN n % 4 = 0 THEN hb ELSE {mul(f'xor(hb, {tail})')} END)[1]"
    fin = f"list_transform([{ht}], lambda a: list_transform([{mul('xor(a, a >> 13)')}], lambda b: xor(b, b >> 15))[1])[1]"
    return f"(SELECT {fin} FROM (SELECT hex({blob}) AS hx, octet_length({blob})::BIGINT AS n))"


KEY_COUNTS = f"""
WITH kc AS (
  SELECT key AS key_bytes, decode(key) AS key, count(*) AS n_messages
  FROM order_messages WHERE key IS NOT NULL GROUP BY key
), placed AS (
  SELECT *, {murmur2_sql('key_bytes')} AS key_hash FROM kc
)
"""

PINS = """
pins AS (SELECT DISTINCT key AS key_text, partition AS pinned FROM partition_routes WHERE key IS NOT NULL)
"""

FAULT = """CASE WHEN NOT is_object THEN 'unreadable' WHEN event_time IS NULL THEN 'no_event_time'
  WHEN order_id IS NULL THEN 'no_order_id' WHEN customer_id IS NULL THEN 'no_customer'
  WHEN amount IS NULL THEN 'no_amount' ELSE 'ok' END"""

LAG = "(epoch_us(send_time) - epoch_us(event_time)) / 1e6"

MINUTE = 'to_timestamp((epoch_us("timestamp") // 60000000) * 60)'
