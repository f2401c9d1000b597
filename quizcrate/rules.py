"""Business rules shared by all plans and jobs."""

from dataclasses import dataclass
from datetime import datetime
from urllib.parse import urlsplit


@dataclass(frozen=True)
class ExportRules:
    """Configuration for the export threshold, recency cutoff and image host.

    Attributes:
        more_than: an owner qualifies for export if it has strictly more entries than this.
        recent_after: ISO date or timestamp; an entry created strictly after it is recent.
        link_prefix: the literal URL prefix that precedes the image name in a link.
    """

    more_than: int = 10
    recent_after: str = "2023-10-01"
    link_prefix: str = "https://assets.example.com/"

    def __post_init__(self) -> None:
        if self.more_than < 0:
            raise ValueError(f"more_than must not be negative, got {self.more_than}")
        if not urlsplit(self.link_prefix).hostname or any(
            character.isspace() for character in self.link_prefix
        ):
            raise ValueError(
                f"link_prefix must be a URL prefix without white space, got {self.link_prefix!r}"
            )
        datetime.fromisoformat(self.recent_after)


DEFAULT_RULES = ExportRules()
