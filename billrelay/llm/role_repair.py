"""Minimum-cost repair of invalid chat role sequences, using dynamic programming over a state machine.

The state is the role of the previous message. Each turn either becomes a new message, possibly preceded by
inserted empty messages, or is merged into the previous message. In both cases it may be relabelled. Turns are
never dropped or reordered.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import inf

START = "start"


@dataclass(frozen=True)
class Transition:
    """A state transition: its ``target`` state, its cost, and the repairs applied to the turn."""

    target: str
    cost: int
    inserted: tuple[str, ...] = ()
    merged: bool = False


#: The transitions available from each state for a turn or sequence of turns, in order of preference.
TransitionsByState = Mapping[str, Sequence[Transition]]


def _default_role_transitions() -> dict[str, tuple[str, ...]]:
    return {
        START: ("user", "system"),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "system": ("user",),
        "tool": ("assistant",),
    }


def _default_role_aliases() -> dict[str, str]:
    return {
        "human": "user",
        "ai": "assistant",
        "bot": "assistant",
        "gpt": "assistant",
        "model": "assistant",
        "developer": "system",
        "function": "tool",
    }


@dataclass(frozen=True)
class TurnRules:
    """Allowed role transitions, valid final roles and repair costs.

    The default costs treat one wrong label as more likely than two other errors. Assigning a role to a turn with no
    known role costs ``label``. Only roles in ``speakers`` are assigned, so a repair cannot promote text to a
    system turn.
    """

    follows: Mapping[str, Sequence[str]] = field(
        default_factory=_default_role_transitions
    )
    final: Sequence[str] = ("assistant",)
    speakers: Sequence[str] = ("user", "assistant")
    aliases: Mapping[str, str] = field(default_factory=_default_role_aliases)
    merge: int = 3
    insert: int = 4
    relabel: int = 5
    label: int = 1

    def known_role(self, role: str | None) -> str | None:
        """Return the canonical role for a label, ignoring case and surrounding whitespace, or None if unknown."""
        name = (role or "").strip().lower()
        name = self.aliases.get(name, name)
        return name if name in self.follows and name != START else None

    def choices(self, role: str | None) -> TransitionsByState:
        """Return each state's minimum-cost transition to each target, given a turn's canonical role or None."""
        costs = {role: 0} if role else {}
        costs |= {
            other: self.relabel if role else self.label
            for other in self.speakers
            if other != role
        }

        def find_best(state: str, target: str) -> list[Transition]:
            edges = (
                [Transition(target, costs[target] + self.merge, merged=True)]
                if target == state
                else []
            )
            paths = [
                path
                for end, path in self._bridges(state).items()
                if target in self.follows[end]
            ]
            edges += [
                Transition(target, costs[target] + self.insert * len(path), path)
                for path in paths
            ]
            return sorted(edges, key=lambda edge: edge.cost)[:1]

        return {
            state: [edge for target in costs for edge in find_best(state, target)]
            for state in self.follows
        }

    def endings(self) -> dict[str, tuple[str, ...]]:
        """Map each state that can reach a final role to the shortest sequence of empty messages that does so."""
        all_paths = {state: self._bridges(state) for state in self.follows}
        final_paths = {
            state: [paths[end] for end in self.final if end in paths]
            for state, paths in all_paths.items()
        }
        return {
            state: min(paths, key=len) for state, paths in final_paths.items() if paths
        }

    def _bridges(self, state: str) -> dict[str, tuple[str, ...]]:
        """Find the shortest sequence of empty messages from ``state`` to each reachable state, using BFS."""
        paths, queue = {state: ()}, [state]
        for current in queue:
            for role in self.follows[current]:
                if role not in paths and role in self.speakers:
                    paths[role] = (*paths[current], role)
                    queue.append(role)
        return paths


def find_min_cost_path(
    steps: Sequence[TransitionsByState], start: str, final_costs: Mapping[str, float]
) -> list[Transition] | None:
    """Return the minimum-cost path from ``start`` to a state in ``final_costs``, or None if there is no path.

    The path has one transition per step. Ties are broken by transition preference at the first differing step.
    """
    costs_to_go = [final_costs]
    for transitions in reversed(steps):
        next_costs = costs_to_go[-1]
        costs_to_go.append(
            {
                state: min(
                    (edge.cost + next_costs.get(edge.target, inf) for edge in edges),
                    default=inf,
                )
                for state, edges in transitions.items()
            }
        )
    if costs_to_go.pop().get(start, inf) == inf:
        return None
    state, path = start, []
    for transitions, next_costs in zip(steps, reversed(costs_to_go)):
        path.append(
            min(
                transitions[state],
                key=lambda edge: edge.cost + next_costs.get(edge.target, inf),
            )
        )
        state = path[-1].target
    return path


def compose_transitions(
    steps: Sequence[TransitionsByState],
) -> dict[str, list[Transition]]:
    """Compose multiple steps into one, preserving the boundary states that :func:`find_min_cost_path` selects."""

    def get_preference_key(start: str, path: list[Transition]) -> list[int]:
        states = [start, *(edge.target for edge in path)]
        return [
            transitions[state].index(edge)
            for transitions, state, edge in zip(steps, states, path)
        ]

    composed = {}
    for start in steps[0]:
        paths = [
            path
            for end in steps[0]
            if (path := find_min_cost_path(steps, start, {end: 0}))
        ]
        paths.sort(key=lambda path: get_preference_key(start, path))
        composed[start] = [
            Transition(path[-1].target, sum(edge.cost for edge in path))
            for path in paths
        ]
    return composed
