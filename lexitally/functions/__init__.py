"""Column expressions: tokenizers, case folding, stripping and quoting."""

from lexitally.functions.text import (
    ALPHA,
    LINE_BREAK,
    WHITE_SPACE,
    WORD_RUN,
    alpha_tokens,
    boundary_tokens,
    fold_line,
    fold_token,
    is_blank,
    json_quote,
    strip_white_space,
    token_class,
)

__all__ = [
    "ALPHA", "LINE_BREAK", "WHITE_SPACE", "WORD_RUN", "alpha_tokens",
    "boundary_tokens", "fold_line", "fold_token", "is_blank", "json_quote",
    "strip_white_space", "token_class",
]
