"""Compute change sets between two tables, and apply them later or to another target."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.conventions import ACTION, STORED_CHECKSUM, SURROGATE_KEY, Action
from tablesync.functions.checksums import portable_checksum
from tablesync.functions.cleansing import clean_text
from tablesync.functions.detectors import has_changed
from tablesync.operators.dimension import CHANGED, SOURCE_KEY, TARGET_KEY
from tablesync.operators.edits import EditFeed, apply_edits
from tablesync.operators.matching import (
    NEW,
    OLD,
    Matching,
    join_on_unique_key,
    pending_action,
    action_by_presence,
)
from tablesync.operators.merge import stored_checksum_differs
from tablesync.operators.schemas import align_types, require_columns
from tablesync.operators.skew import find_hot_keys, lookup


class Comparison:
    """A diff of two tables joined on a unique key. By default, all other shared columns are compared.

    Raises ``SchemaError`` if a column is missing or has incompatible types.
    """

    def __init__(self, source: DataFrame, target: DataFrame, matching: Matching):
        self._matching = matching
        self._compared = matching.compared(
            [c for c in source.columns if c in target.columns]
        )
        required_columns = [*matching.keys, *self._compared]
        require_columns(source, required_columns, "source")
        require_columns(target, required_columns, "target")
        source, self._target = align_types(source, target, required_columns)
        self._source = source.select(*dict.fromkeys(required_columns))

    def actions(self) -> DataFrame:
        """Return every key with its action and a ``changed`` flag. Any match is an ``UPDATE``."""
        return self._pairs().select(
            *self._keys(),
            action_by_presence().alias(ACTION),
            self._changed().cast("int").alias(CHANGED),
        )

    def row_images(self) -> DataFrame:
        """Return each change with its key, action, and ``old_`` and ``new_`` values."""
        old_values = [F.col(OLD)[name].alias(f"old_{name}") for name in self._compared]
        new_values = [F.col(NEW)[name].alias(f"new_{name}") for name in self._compared]
        return self._pending().select(*self._keys(), ACTION, *old_values, *new_values)

    def changed_columns(self) -> DataFrame:
        """Return each change with its key, action and, for an update, the columns that differ."""
        changed_names = [F.when(self._changed([name]), name) for name in self._compared]
        column_list = F.when(
            F.col(ACTION) == Action.UPDATE, F.concat_ws(",", *changed_names)
        )
        return self._pending().select(
            *self._keys(), ACTION, column_list.alias("changed_columns")
        )

    def detector_verdicts(self) -> DataFrame:
        """Return matched keys flagged by any change detector, with one ``by_`` flag per detector."""
        fields = [self._source.schema[name] for name in self._compared]
        new, old = F.col(NEW), F.col(OLD)
        flags = {
            "by_null_safe": has_changed(new, old, fields),
            "by_not_equal": has_changed(new, old, fields, "not_equal"),
            "by_concat": has_changed(new, old, fields, "concat"),
            "by_collation": has_changed(new, old, fields, ignore_case=True),
        }
        is_changed = F.col("by_null_safe")
        checksum_columns = (
            [STORED_CHECKSUM] if STORED_CHECKSUM in self._target.columns else []
        )
        if checksum_columns:
            checksum = portable_checksum(new[name] for name in self._source.columns)
            flags["by_stored_checksum"] = stored_checksum_differs(checksum)
            is_changed |= F.col("by_stored_checksum")
        flag_columns = [flag.alias(name) for name, flag in flags.items()]
        return (
            self._pairs("inner", checksum_columns)
            .select(*self._keys(), *flag_columns)
            .where(is_changed)
        )

    def text_change_kinds(self) -> DataFrame:
        """Count changed rows by column and kind, to separate real edits from formatting noise."""
        change_kinds = [
            F.struct(
                F.lit(name).alias("column_name"),
                _classify_change(name).alias("change_kind"),
            )
            for name in self._compared
        ]
        return (
            self._pairs("inner")
            .where(self._changed())
            .select(F.inline(F.array(*change_kinds)))
            .where(F.col("change_kind").isNotNull())
            .groupBy("column_name", "change_kind")
            .agg(F.count("*").alias("row_count"))
        )

    def _pairs(self, how: str = "full", extra_columns: Sequence[str] = ()) -> DataFrame:
        target = self._target.select(*self._source.columns, *extra_columns)
        return join_on_unique_key(self._source, target, self._matching, how)

    def _pending(self) -> DataFrame:
        joined_df = self._pairs().withColumn(ACTION, pending_action(self._changed()))
        return joined_df.where(F.col(ACTION).isNotNull())

    def _changed(self, columns: Sequence[str] | None = None) -> Column:
        return self._matching.differs_in(self._source, columns or self._compared)

    def _keys(self) -> list[Column]:
        return [
            F.coalesce(F.col(NEW)[k], F.col(OLD)[k]).alias(k)
            for k in self._matching.keys
        ]


def _classify_change(column: str) -> Column:
    new, old = (F.col(side)[column].cast("string") for side in (NEW, OLD))
    new_normalized, old_normalized = (
        clean_text(text, ":print:", "keep strip lower") for text in (new, old)
    )
    return (
        F.when(new.eqNullSafe(old), None)
        .when(old.isNull(), "from_null")
        .when(new.isNull(), "to_null")
        .when(F.trim(new) == F.trim(old), "padding")
        .when(F.lower(F.trim(new)) == F.lower(F.trim(old)), "letter_case")
        .when(new_normalized == old_normalized, "unprintable")
        .otherwise("content")
    )


def apply_row_images(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    actions: Sequence[str] = tuple(Action),
    soft_deletes: bool = False,
) -> DataFrame:
    """Apply the given ``actions`` from ``Comparison.row_images`` to a target with a status column."""
    feed = EditFeed(keys, _row_image_columns(changes, keys), ACTION)
    edits = changes.where(F.col(ACTION).isin(*actions)).select(
        *keys,
        ACTION,
        *[F.col(f"new_{name}").alias(name) for name in feed.values],
        *[F.lit(0).alias(name) for name in feed.order],
    )
    return apply_edits(target, edits, feed, soft_deletes)


def invert_row_images(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row images that roll back ``changes``."""
    action = F.col(ACTION)
    inverted_columns = {
        ACTION: F.when(action == Action.INSERT, Action.DELETE)
        .when(action == Action.DELETE, Action.INSERT)
        .otherwise(action)
    }
    for name in _row_image_columns(changes, keys):
        inverted_columns |= {
            f"old_{name}": F.col(f"new_{name}"),
            f"new_{name}": F.col(f"old_{name}"),
        }
    return changes.withColumns(inverted_columns)


def _row_image_columns(changes: DataFrame, keys: Sequence[str]) -> list[str]:
    non_key_columns = changes.drop(*keys).columns
    return [
        name.removeprefix("new_") for name in non_key_columns if name.startswith("new_")
    ]


def resolve_xref(
    xref: DataFrame,
    source: DataFrame,
    target: DataFrame,
    columns: Sequence[str],
    source_id: str = SURROGATE_KEY,
) -> DataFrame:
    """Add the ``old_`` and ``new_`` values of ``columns`` to a keys-only cross-reference.

    Either join key may be skewed: one source row can update any number of target rows with the
    same natural key, and every insert has a null target key.
    """

    def select_row_image(
        df: DataFrame, key: str, xref_key: str, prefix: str
    ) -> DataFrame:
        values = [F.col(name).alias(prefix + name) for name in columns]
        return df.select(F.col(key).alias(xref_key), *values)

    hot_source_keys = find_hot_keys(xref, [SOURCE_KEY])
    xref_with_old = lookup(
        xref, select_row_image(target, SURROGATE_KEY, TARGET_KEY, "old_"), [TARGET_KEY]
    )
    new_images = select_row_image(source, source_id, SOURCE_KEY, "new_")
    image_columns = [prefix + name for prefix in ("old_", "new_") for name in columns]
    return lookup(xref_with_old, new_images, [SOURCE_KEY], hot=hot_source_keys).select(
        *xref.columns, *image_columns
    )
