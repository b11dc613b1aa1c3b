"""Text preprocessing for language model training: scoring, deduplication, mixing and tokenisation.

Nothing else in barflow depends on this package.
"""

from barflow.session import register_pickle_by_value

register_pickle_by_value(__name__)
