"""DuckDB reference queries for the jobs in ``cleansing``, using POSIX regex character classes."""

from tablesync.people.common_sql import remove_chars_sql, keep_chars_sql, lower

_NAMED_CLASSES = """[':print:', ':alnum:', ':alpha:', ':upper:', ':lower:', ':punct:', ':ascii:',
             ':cntrl:', ':blank:', ':graph:', ':space:', ':word:', ':xdigits:']"""
_PRINTABLE_NOTE_TEXT = keep_chars_sql("note_text", "[:print:]")


def _apply_rules_sql(rules_table: str) -> str:
    """Build SQL that applies each valid rule in ``rules_table`` to each note.

    The table must have ``char_class`` and ``rule_action`` columns.
    """
    return rf"""
    WITH spelled AS (
        SELECT *, list_contains({_NAMED_CLASSES}, lower(char_class)) AS is_named,
               regexp_extract_all(char_class, '(?s).-.|.') AS parts,
               coalesce(lower(rule_action), '') AS words
        FROM {rules_table}
    ),
    usable AS (
        SELECT *, if(is_named, '[' || replace(lower(char_class), 'xdigits', 'xdigit') || ']',
                     array_to_string(list_transform(parts, lambda part: printf(
                         '\x{{%x}}-\x{{%x}}', unicode(part[1]), unicode(part[-1]))), '')) AS members
        FROM spelled
        WHERE is_named OR (char_class <> '' AND char_class NOT LIKE ':%:'
                           AND len(list_filter(parts, lambda part: part[1] > part[-1])) = 0)
    ),
    filtered AS (
        SELECT *, regexp_replace(note_text, if(words LIKE '%delete%', '[', '[^') || members || ']',
                                 '', 'g') AS remaining
        FROM (SELECT note_id, note_text, unnest((SELECT list(usable) FROM usable), max_depth := 2)
              FROM person_notes)
    ),
    trimmed AS (
        SELECT *, CASE WHEN words LIKE '%strip%' THEN trim(remaining, ' ')
                       WHEN words LIKE '%ltrim%' THEN ltrim(remaining, ' ')
                       WHEN words LIKE '%rtrim%' THEN rtrim(remaining, ' ')
                       ELSE remaining END AS bare
        FROM filtered
    )
    SELECT *, CASE WHEN words LIKE '%upper%' THEN upper(replace(bare, 'ß', 'ss'))
                   WHEN words LIKE '%lower%' THEN {lower("bare")}
                   ELSE bare END AS cleaned
    FROM trimmed
    """


CLEAN_TABLE = f"""
SELECT note_id, {keep_chars_sql("first_name", "[:print:]")} AS first_name,
       {keep_chars_sql("last_name", "[:print:]")} AS last_name, written_at,
       {keep_chars_sql("phone", "[:print:]")} AS phone, {_PRINTABLE_NOTE_TEXT} AS note_text
FROM person_notes
"""

CLEAN_BY_RULES = (
    f"SELECT note_id, rule_id, cleaned FROM ({_apply_rules_sql('clean_rules')})"
)

_NAMED_CLASS_RULES = (
    f"(SELECT unnest({_NAMED_CLASSES}) AS char_class, 'keep' AS rule_action)"
)

CLEAN_NAMED_CLASSES = f"""
SELECT note_id, char_class, cleaned AS kept FROM ({_apply_rules_sql(_NAMED_CLASS_RULES)})
"""

_MATRIX_RULES = f"""(
    SELECT char_class, unnest(['keep', 'delete', 'keep ltrim', 'keep rtrim', 'keep strip',
                               'keep strip upper', 'keep strip lower']) AS rule_action
    FROM (SELECT unnest({_NAMED_CLASSES} || ['aeiou', 'aeiouAEIOU']) AS char_class)
)"""

CLEAN_CLASS_MATRIX = f"""
SELECT char_class, rule_action, coalesce(sum(length(cleaned)), 0)::BIGINT AS total_length,
       count(*) FILTER (cleaned <> note_text) AS changed_rows,
       count(*) FILTER (cleaned = '') AS empty_rows
FROM {_MATRIX_RULES} LEFT JOIN ({_apply_rules_sql(_MATRIX_RULES)}) USING (char_class, rule_action)
GROUP BY char_class, rule_action
"""

CLEAN_REMOVED_CHARACTERS = """
SELECT column_name, unicode(lost) AS code_point, count(*) AS occurrences,
       count(DISTINCT note_id) AS row_count
FROM (
    SELECT note_id, column_name, unnest(regexp_extract_all(text, '[^[:print:]]')) AS lost
    FROM person_notes UNPIVOT (text FOR column_name IN (first_name, last_name, phone, note_text))
)
GROUP BY column_name, code_point
"""

CLEAN_DELETE = f"""
SELECT note_id, {remove_chars_sql("note_text", "[:cntrl:]")} AS no_controls,
       {remove_chars_sql("note_text", "[:space:]")} AS no_space,
       {remove_chars_sql("note_text", "[:punct:]")} AS no_punct,
       {remove_chars_sql("note_text", "[:ascii:]")} AS no_ascii
FROM person_notes
"""

CLEAN_CUSTOM_CLASS = rf"""
SELECT note_id, {keep_chars_sql("phone", "0-9")} AS phone_digits, {keep_chars_sql("phone", "0-9+-")} phone_dial,
       {keep_chars_sql("note_text", "aeiou")} AS vowels, {keep_chars_sql("note_text", "aeiouAEIOU")} any_vowels,
       translate(note_text, '^[]\', '') AS no_markup
FROM person_notes
"""

CLEAN_TRIM_AND_CASE = f"""
SELECT note_id, ltrim(text, ' ') AS left_trimmed, rtrim(text, ' ') AS right_trimmed,
       trim(text, ' ') AS stripped, upper(stripped) AS upper_text, lower(stripped) AS lower_text,
       upper(left_trimmed) AS mixed_action
FROM (SELECT note_id, {_PRINTABLE_NOTE_TEXT} AS text FROM person_notes)
"""

CLEAN_FILTERED_ROWS = f"""
SELECT sk, email_address, {keep_chars_sql("email_address", "[:alpha:]")} AS letters,
       {keep_chars_sql("email_address", "[:print:]")} AS printable
FROM person_source WHERE contains(email_address, '1')
"""

CLEAN_SQL_FUNCTION = f"""
SELECT doc_id, {keep_chars_sql("text", "[:print:]")} AS by_default,
       {keep_chars_sql("text", "[:alpha:]")} AS letters, upper(trim(by_default, ' ')) AS tidy
FROM documents
"""
