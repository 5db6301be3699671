"""Status rules that determine when a library starts or stops holding a title."""

from dataclasses import dataclass

# Circulation system item status codes that jobs reference individually.
LOST = 7
MISSING = 10
WITHDRAWN = 11


@dataclass(frozen=True)
class Policy:
    """Rules for interpreting the circulation system's status codes when building feeds.

    Attributes:
        circulating: Item statuses of a copy in normal circulation.
        recoverable: Item statuses that trigger a new add when a copy returns to circulation.
        terminal: Item statuses of a copy that is out of circulation.
        final_record_status: Record status of a fully catalogued item.
        deleted_status_name: Name of the record status for deleted items. The code varies
            between installations, so it is looked up by name.
        case_sensitive: Whether to compare text case-sensitively. Applies to the add feed's control
            number prefix and ``deleted_status_name``; the delete feed's prefix always ignores case.
    """

    circulating: tuple[int, ...] = (1, 2, 3, 4, 5, 6)
    recoverable: tuple[int, ...] = (7, 10, 11)
    terminal: tuple[int, ...] = (7, 8, 9, 10, 11, 16, 20, 21)
    final_record_status: int = 1
    deleted_status_name: str = "Deleted"
    case_sensitive: bool = False


DEFAULT_POLICY = Policy()
