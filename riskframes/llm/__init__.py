"""Text corpus preprocessing for LLM training. Nothing else in the library depends on this package."""

from riskframes.session import register_pickle_by_value

register_pickle_by_value(__name__)
