"""Operators that turn a raw text corpus into training data for language models.

All operators take a table with an integer ``doc_id`` and a ``text`` column. Module docstrings
describe the algorithms, and operator docstrings describe how edge cases are handled.
"""

from spark_digest.plans.workers import register_module_by_value

register_module_by_value(__name__)
