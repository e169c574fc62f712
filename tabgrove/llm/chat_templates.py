"""Chat templates and role order state machines, both defined as plain data."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

START, REJECTED = "start", "rejected"
_ESCAPE_PREFIX = "&#"
_ESCAPE_PATTERN = re.compile(r"&#([0-9]+);")


class Segment(NamedTuple):
    """A piece of formatted text and whether it is included in the training loss."""

    text: str
    loss: bool


@dataclass(frozen=True)
class RoleStateMachine:
    """A finite-state machine that validates role order, beginning in ``START``.

    ``transitions`` maps each state and allowed role to the next state. Any other role leads to the absorbing state
    ``REJECTED``. A conversation is valid if it ends in one of the ``accepting`` states.
    """

    transitions: Mapping[str, Mapping[str, str]]
    accepting: tuple[str, ...]

    def __post_init__(self) -> None:
        referenced_states = {
            START,
            *self.accepting,
            *(
                state
                for next_states in self.transitions.values()
                for state in next_states.values()
            ),
        }
        if (
            not referenced_states <= self.transitions.keys()
            or REJECTED in self.transitions
        ):
            raise ValueError(
                f"Every state, {START!r} included, needs its transitions, and {REJECTED!r} has none."
            )

    @property
    def states(self) -> list[str]:
        return [*self.transitions, REJECTED]

    def after(self, state: str, role: str) -> str:
        """Return the next state after a turn by ``role``."""
        return self.transitions.get(state, {}).get(role, REJECTED)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``before_role``, the role, ``after_role``, the text, ``after_text`` and ``separator``.

    ``before_role``, ``after_text`` and the ``reserved`` strings are control strings. When one starts inside a role
    or text, its first character is escaped as ``&#<code point>;``, as is the ampersand of any ``&#``. This prevents
    content from opening or closing a turn, and ``unescape`` restores the original exactly.

    Attributes:
        loss_roles: The roles whose text is included in the training loss.
        loss_on_end: Whether to also include their ``after_text``, which teaches the model when to stop.
    """

    before_role: str
    after_role: str
    after_text: str
    separator: str = ""
    reserved: tuple[str, ...] = ()
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_end: bool = False

    def __post_init__(self) -> None:
        for marker in (
            self.before_role,
            self.after_role,
            self.after_text,
            *self.reserved,
        ):
            if re.search(r"[&;]|\A#?[0-9]*\Z", marker):
                raise ValueError(
                    f"{marker!r} is empty or could be mistaken for part of an escape."
                )

    def segments(self, role: str, text: str) -> list[Segment]:
        """Format one turn as segments, omitting empty ones."""
        is_loss_role = role in self.loss_roles
        header = (
            self.before_role
            + _escape_controls(role, self._role_controls, self.after_role)
            + self.after_role
        )
        parts = (
            Segment(header, False),
            Segment(
                _escape_controls(
                    text, self._text_controls, self.after_text + self.separator
                ),
                is_loss_role,
            ),
            Segment(self.after_text, is_loss_role and self.loss_on_end),
            Segment(self.separator, False),
        )
        return [part for part in parts if part.text]

    def turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse complete formatted turns into (role, text) pairs. Raise ``ValueError`` on any other text."""
        position = 0
        while position < len(formatted):
            turn_match = self._turn.match(formatted, position)
            if not turn_match:
                raise ValueError(f"No turn begins at character {position}.")
            yield unescape(turn_match[1]), unescape(turn_match[2])
            position = turn_match.end()

    @cached_property
    def _turn(self) -> re.Pattern:
        markers = self.before_role, self.after_role, self.after_text + self.separator
        return re.compile("(.*?)".join(map(re.escape, markers)), re.DOTALL)

    @cached_property
    def _text_controls(self) -> re.Pattern:
        return _control_start_pattern(
            [_ESCAPE_PREFIX, self.before_role, self.after_text, *self.reserved]
        )

    @cached_property
    def _role_controls(self) -> re.Pattern:
        return _control_start_pattern(
            [
                _ESCAPE_PREFIX,
                self.before_role,
                self.after_role,
                self.after_text,
                *self.reserved,
            ]
        )


CHATML = ChatTemplate(
    "<|im_start|>", "\n", "<|im_end|>", separator="\n", reserved=("<|endoftext|>",)
)

# An optional system turn followed by alternating user and assistant turns.
ALTERNATING_ROLES = RoleStateMachine(
    {
        START: {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    accepting=("asked", "answered"),
)


def unescape(text: str) -> str:
    """Decode escape sequences to restore the original role or text."""
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1])), text)


def _control_start_pattern(controls: Sequence[str]) -> re.Pattern:
    """Build a regex that consumes only the first character of each control string, so overlapping ones all match."""
    return re.compile(
        "|".join(
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in controls
        )
    )


def _escape_controls(content: str, control_pattern: re.Pattern, suffix: str) -> str:
    """Escape every control string that starts in ``content``, including those that ``suffix`` would complete."""
    escaped = control_pattern.sub(
        lambda match: (
            f"&#{ord(match[0])};" if match.start() < len(content) else match[0]
        ),
        content + suffix,
    )
    return escaped.removesuffix(suffix)
