"""Column expressions for a chat template that is safe against delimiter injection.

An assistant turn is formatted as ``<s>assistant\\ntext</s>`` and any other as ``[INST]role\\ntext[/INST]``. In roles and
texts, ampersands and the first character of each delimiter are escaped as numeric entities. Parsing unescapes them.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ASSISTANT = "assistant"
ANSWER_DELIMITERS = ("<s>", "</s>")
PROMPT_DELIMITERS = ("[INST]", "[/INST]")

_TEXT_CONTROL_SEQUENCES = ("&", *ANSWER_DELIMITERS, *PROMPT_DELIMITERS)
_ROLE_CONTROL_SEQUENCES = (*_TEXT_CONTROL_SEQUENCES, "\n")


def format_turn_parts(role: Column, text: Column) -> tuple[Column, Column, Column]:
    """Return a turn's header, escaped text and closing delimiter. A null role or text is treated as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    opening, closing = (
        F.when(role == ASSISTANT, ANSWER_DELIMITERS[i]).otherwise(PROMPT_DELIMITERS[i])
        for i in (0, 1)
    )
    return (
        F.concat(opening, _escape(role, _ROLE_CONTROL_SEQUENCES), F.lit("\n")),
        _escape(text, _TEXT_CONTROL_SEQUENCES),
        closing,
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of turns, each with its unescaped ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, "\n", 1)
        role = F.regexp_replace(
            header,
            _build_alternation_regex(ANSWER_DELIMITERS[0], PROMPT_DELIMITERS[0]),
            "",
        )
        text = F.substr(turn, F.length(header) + 2)
        return F.struct(
            _unescape(role, _ROLE_CONTROL_SEQUENCES).alias("role"),
            _unescape(text, _TEXT_CONTROL_SEQUENCES).alias("text"),
        )

    turns = F.split(
        formatted, _build_alternation_regex(ANSWER_DELIMITERS[1], PROMPT_DELIMITERS[1])
    )
    return F.transform(F.filter(turns, lambda turn: turn != ""), parse_turn)


def extract_span_texts(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text of each span. ``start`` (0-based) and ``length`` are measured in code points."""
    escaped_texts = F.transform(
        spans, lambda span: F.substring(formatted, span["start"] + 1, span["length"])
    )
    return F.transform(
        escaped_texts, lambda text: _unescape(text, _TEXT_CONTROL_SEQUENCES)
    )


def _to_escape_entity(sequence: str) -> Column:
    return F.lit(f"&#{ord(sequence[0])};{sequence[1:]}")


def _escape(text: Column, sequences: tuple[str, ...]) -> Column:
    return reduce(
        lambda acc, seq: F.replace(acc, F.lit(seq), _to_escape_entity(seq)),
        sequences,
        text,
    )


def _unescape(text: Column, sequences: tuple[str, ...]) -> Column:
    return reduce(
        lambda acc, seq: F.replace(acc, _to_escape_entity(seq), F.lit(seq)),
        sequences[::-1],
        text,
    )


def _build_alternation_regex(*delimiters: str) -> str:
    return "|".join(f"\\Q{delimiter}\\E" for delimiter in delimiters)
