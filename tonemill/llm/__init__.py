"""Curation of training corpora for language models: filtering, deduplication, scoring, mixing.

Operators read the columns ``doc_id`` and ``text``. Words are delimited by ASCII whitespace, and
null text is treated as an empty string. Nothing else in the library imports this
package.
"""
