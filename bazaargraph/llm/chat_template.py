"""A declarative chat template with markers, reversible escaping and a role state machine."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F

# The states before the first turn and after the last. Every other state is a role.
START, END = "<start>", "<end>"

# Allowed transitions from each state.
DEFAULT_ROLE_TRANSITIONS = {
    START: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool", END),
    "tool": ("assistant", "tool"),
}


def _overlaps_itself(marker: str) -> bool:
    return any(marker.endswith(marker[:size]) for size in range(1, len(marker)))


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as role marker, role, text marker, text, end marker and separator.

    Within a role or text, the control strings (markers and ``reserved`` strings) and the ``escape``
    character itself are each replaced by the escape character followed by a digit.

    The loss mask covers the text of turns from ``learned_roles``, and also their end markers if
    ``learns_to_stop`` is set.
    """

    role_marker: str = "<turn>"
    text_marker: str = "<text>"
    end_marker: str = "</turn>"
    separator: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    escape: str = "\\"
    transitions: Mapping[str, tuple[str, ...]] = field(
        default_factory=DEFAULT_ROLE_TRANSITIONS.copy
    )
    learned_roles: tuple[str, ...] = ("assistant",)
    learns_to_stop: bool = False

    def __post_init__(self) -> None:
        control_strings = (
            self.role_marker,
            self.text_marker,
            self.end_marker,
            *self.reserved,
        )
        if (
            len(self.escape) != 1
            or self.escape in digits
            or len(control_strings) >= len(digits)
        ):
            raise ValueError(
                "escapes are one character and a digit, for up to nine strings"
            )
        if not all(control_strings) or set(self.escape + digits) & set(
            "".join(control_strings)
        ):
            raise ValueError(
                "a control string must not be empty, or hold a digit or the escape"
            )
        if _overlaps_itself(self.text_marker) or _overlaps_itself(
            self.end_marker + self.separator
        ):
            raise ValueError(
                "a marker that follows free text must not end as it begins"
            )

    def _codes(self) -> list[tuple[Column, Column]]:
        literals = (
            self.escape,
            self.role_marker,
            self.text_marker,
            self.end_marker,
            *self.reserved,
        )
        return [
            (F.lit(text), F.lit(self.escape + digit))
            for text, digit in zip(literals, digits)
        ]

    def escaped(self, text: Column) -> Column:
        """Escape all control strings and escape characters in ``text``."""
        for literal, escape_sequence in self._codes():
            text = F.replace(text, literal, escape_sequence)
        return text

    def unescaped(self, text: Column) -> Column:
        """Reverse ``escaped`` to restore the original text."""
        for literal, escape_sequence in reversed(self._codes()):
            text = F.replace(text, escape_sequence, literal)
        return text

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether the transition is allowed. A null state means START, a null role END."""
        is_allowed = F.lit(False)
        for source, targets in self.transitions.items():
            matches_source = state.eqNullSafe(None if source == START else source)
            for target in targets:
                is_allowed |= matches_source & role.eqNullSafe(
                    None if target == END else target
                )
        return is_allowed

    def segments(self, role: Column, text: Column) -> Column:
        """Format one turn as an array of ``(text, loss)`` segments."""
        has_loss = role.isin(*self.learned_roles)
        header = F.concat(
            F.lit(self.role_marker), self.escaped(role), F.lit(self.text_marker)
        )
        turn_segments = [
            (header, F.lit(False)),
            (self.escaped(text), has_loss),
            (F.lit(self.end_marker), has_loss & F.lit(self.learns_to_stop)),
            (F.lit(self.separator), F.lit(False)),
        ]
        return F.array(
            *[
                F.struct(content.alias("text"), loss.alias("loss"))
                for content, loss in turn_segments
            ]
        )

    def parsed(self, formatted: Column) -> Column:
        """Parse formatted text back into ``(role, text)`` turns using only the markers."""

        def parse_turn(formatted_turn: Column) -> Column:
            body = F.substr(formatted_turn, F.lit(len(self.role_marker) + 1))
            role, text = (
                F.split_part(body, F.lit(self.text_marker), F.lit(n)) for n in (1, 2)
            )
            return F.struct(
                self.unescaped(role).alias("role"), self.unescaped(text).alias("text")
            )

        end_pattern = "".join(
            f"\\x{{{ord(char):x}}}" for char in self.end_marker + self.separator
        )
        return F.transform(
            F.array_remove(F.split(formatted, end_pattern), ""), parse_turn
        )
