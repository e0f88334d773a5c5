"""SQL fragments shared by the DuckDB reference queries."""

ATTRIBUTES = ("first_name", "last_name", "email_address")
OPEN_END = "TIMESTAMP '9999-12-31 23:59:59'"
SOURCE_SNAPSHOT_AT = "TIMESTAMP '2025-01-06 02:00:00'"

# Predicates comparing a source row (alias s) with a target row (alias t).
NAME_JOIN_CONDITION = "s.first_name = t.first_name AND s.last_name = t.last_name"
ANY_ATTRIBUTE_CHANGED = (
    "("
    + " OR ".join(f"s.{name} IS DISTINCT FROM t.{name}" for name in ATTRIBUTES)
    + ")"
)

INCOMPLETE_NAME = "(first_name IS NULL OR last_name IS NULL)"

# Partitions by name, placing each row with an incomplete name in its own partition.
NAME_PARTITION_KEY = f"first_name, last_name, CASE WHEN {INCOMPLETE_NAME} THEN sk END"

# One row per snapshot, with its sequence number and the next snapshot's timestamp.
SNAPSHOT_CALENDAR = f"""(
    SELECT snapshot_at,
           row_number() OVER (ORDER BY snapshot_at) AS step,
           lead(snapshot_at, 1, {OPEN_END}) OVER (ORDER BY snapshot_at) AS next_at
    FROM (SELECT DISTINCT snapshot_at FROM person_snapshots)
)"""

# Deduplicated snapshot rows joined to the snapshot calendar.
SNAPSHOT_ROWS = f"(SELECT DISTINCT * FROM person_snapshots JOIN {SNAPSHOT_CALENDAR} USING (snapshot_at))"

LATEST_EDITS = """(
    SELECT * FROM person_edits
    QUALIFY row_number() OVER (PARTITION BY sk ORDER BY edited_at DESC, edit_id DESC) = 1
)"""


def with_string_timestamps(history_query: str) -> str:
    """Wrap a query to format ``valid_from`` and ``valid_to`` as strings."""
    return f"""
    SELECT * REPLACE (strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
                      strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to)
    FROM ({history_query})
    """


def keep_chars_sql(expr: str, char_class: str) -> str:
    """Build SQL that keeps only the characters matching the regex ``[char_class]``."""
    return f"regexp_replace({expr}, '[^{char_class}]', '', 'g')"


def remove_chars_sql(expr: str, char_class: str) -> str:
    """Build SQL that removes the characters matching the regex ``[char_class]``."""
    return f"regexp_replace({expr}, '[{char_class}]', '', 'g')"


def lower(expr: str) -> str:
    """Build lowercasing SQL that adds two Unicode rules DuckDB lacks: final sigma and dotted I."""
    final_sigma = rf"regexp_replace({expr}, '(\pL)Σ($|\PL)', '\1ς\2', 'g')"
    return f"lower(replace({final_sigma}, 'İ', 'i' || chr(775)))"


def crc32_sql(expr: str) -> str:
    """Build SQL that computes the gzip CRC-32 bit by bit, since DuckDB has no built-in for it."""
    hex_digits = f"hex(encode({expr}))"
    bits = (
        f"list_transform(range(4 * length({hex_digits})), "
        f"lambda i: (('0x' || substr({hex_digits}, 2 * (i // 8) + 1, 2))::BIGINT >> (i % 8)) & 1)"
    )
    reducer = f"lambda crc, b: xor(crc >> 1, xor(crc & 1, b) * {0xEDB88320})"
    return f"xor(list_reduce({bits}, {reducer}, {0xFFFFFFFF}::BIGINT), {0xFFFFFFFF})"


def row_crc32_sql(table_alias: str) -> str:
    """Build SQL for the row checksum stored in the mirror table."""
    fields = ", ".join(
        f"coalesce({table_alias}.{name}, '<null>')" for name in ATTRIBUTES
    )
    return crc32_sql(f"concat_ws('|', {table_alias}.sk, {fields})")
