"""Settings shared by all tables in a load."""

from dataclasses import asdict, dataclass
from datetime import datetime

MAX_BAD_LINES = 10
ID_WIDTH = 5


@dataclass(frozen=True)
class LoadSettings:
    """Parameters of a load. The load time is passed explicitly to make loads reproducible.

    Attributes:
        load_time: Timestamp added to every silver row; birth dates after it are discarded.
        id_width: Number of trailing characters of an ERP id that contain the CRM customer id.
        max_bad_lines: An extract file with more bad lines than this is rejected entirely.
        strict_dates: Fail the sales load on an invalid date such as 20230230, instead of storing a null.
        sales_by_month: Partition silver sales by order month to support incremental merges.
        required_feeds: Fail before anything is written if any of these feeds has no files. Other feeds without
            files are loaded as empty tables.
    """

    load_time: datetime
    id_width: int = ID_WIDTH
    max_bad_lines: int = MAX_BAD_LINES
    strict_dates: bool = False
    sales_by_month: bool = False
    required_feeds: tuple[str, ...] = ()

    def as_note(self) -> dict:
        """Return the settings as a JSON-serializable dict."""
        return asdict(self) | {
            "load_time": self.load_time.isoformat(),
            "required_feeds": list(self.required_feeds),
        }

    @classmethod
    def from_note(cls, data: dict) -> "LoadSettings":
        """Deserialize settings from a dict produced by ``as_note``."""
        load_time = datetime.fromisoformat(data["load_time"])
        required_feeds = tuple(data.get("required_feeds", ()))
        return cls(**data | {"load_time": load_time, "required_feeds": required_feeds})


# The built-in queries assume a snapshot taken at the start of 2025, with ten-digit customer ids.
SNAPSHOT_SETTINGS = LoadSettings(load_time=datetime(2025, 1, 1), id_width=10)
