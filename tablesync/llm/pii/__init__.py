"""Finding and redacting personal data and credentials, in built-in expressions only.

``candidates`` proposes overlapping spans with high recall, ``model`` scores them with boosted trees
and calibrates a threshold for each kind, and ``redaction`` selects and replaces them.
"""

from tablesync.llm.pii.examples import made_up_examples
from tablesync.llm.pii.model import SpanModel
from tablesync.llm.pii.redaction import find_pii, redact_pii

__all__ = ["SpanModel", "find_pii", "made_up_examples", "redact_pii"]
