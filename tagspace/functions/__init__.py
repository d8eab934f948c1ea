"""Column expressions used across the operators."""

from tagspace.functions.columns import (
    IMDB_URL_FORMAT,
    LABEL_LENGTH,
    STRENGTH_BANDS,
    clean_tag_list,
    colour,
    imdb_url,
    is_valid_score,
    rank_key,
    score_text,
    strength,
    title_label,
)

__all__ = [
    "IMDB_URL_FORMAT",
    "LABEL_LENGTH",
    "STRENGTH_BANDS",
    "clean_tag_list",
    "colour",
    "imdb_url",
    "is_valid_score",
    "rank_key",
    "score_text",
    "strength",
    "title_label",
]
