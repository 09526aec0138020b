"""Workflow configuration: status names, board aliases and skew thresholds."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Workflow:
    """Names of the workflow states and how raw board labels map onto them.

    ``aliases`` maps a board-specific label to its canonical label; matching is
    exact, so case or spacing variants pass through unchanged.

    The last two fields tune the hot-key split of per-ticket ordered windows:
    a ticket with more than ``hot_key_rows`` status rows is cut into time slices
    of about ``rows_per_split`` rows. Results do not depend on these values, only the task balance does.
    """

    status_field: str = "status"
    start_status: str = "Staging"
    review_status: str = "In Review"
    done_status: str = "Done"
    dismissed_status: str = "Dismissed"
    # Canonical statuses in which a ticket waits rather than being worked on.
    waiting_statuses: tuple[str, ...] = ("In Review", "Blocked")
    # Board labels and the canonical label each one stands for.
    aliases: tuple[tuple[str, str], ...] = (
        ("Code Review", "In Review"),
        ("Accepted", "Done"),
    )
    hot_key_rows: int = 1_000_000
    rows_per_split: int = 250_000

    def canonical_groups(self) -> dict[str, list[str]]:
        """Canonical label -> every raw label that maps to it, itself included."""
        groups: dict[str, list[str]] = {}
        for raw, canon in self.aliases:
            groups.setdefault(canon, [canon])
            if raw not in groups[canon]:
                groups[canon].append(raw)
        return groups


DEFAULT_WORKFLOW = Workflow()
