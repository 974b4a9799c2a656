"""Table manifests, which list the Parquet directories that make up one version of a table."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

PART_COLUMN = "part"


@dataclass(frozen=True)
class Part:
    """An immutable Parquet directory, either under its table's directory or at an external path.

    It contains rows from loads ``first_load`` to ``last_load`` and has been compacted ``tier``
    times. ``dates`` lists the dates it covers, if known. Rows on ``outdated`` dates are logically
    deleted.
    """

    location: str
    first_load: int = 0
    last_load: int = 0
    tier: int = 0
    size: int = 0
    files: int = 1
    buckets: int | None = None
    dates: Sequence[str] | None = None
    outdated: Sequence[str] = ()

    @property
    def is_inherited(self) -> bool:
        return not self.location.startswith(f"{PART_COLUMN}=")

    def may_hold(self, dates: Iterable[date | None]) -> bool:
        return self.dates is None or not set(to_date_keys(dates)).isdisjoint(self.dates)


@dataclass(frozen=True)
class Manifest:
    """A table's ``parts`` as of ``version``. A load is numbered by the version that commits it.

    ``rewritten`` is the last version that updated or deleted rows. ``writers`` maps each named
    writer to its latest token and load number. ``note`` holds custom metadata for the table's owner.
    """

    version: int = 0
    parts: Sequence[Part] = ()
    rewritten: int = 0
    writers: Mapping[str, Sequence] = field(default_factory=dict)
    note: Mapping = field(default_factory=dict)

    @property
    def buckets(self) -> int | None:
        """The bucket count shared by all bucketed parts."""
        return next((part.buckets for part in self.parts if part.buckets), None)

    def to_bytes(self) -> bytes:
        return json.dumps(asdict(self)).encode()

    @classmethod
    def from_bytes(cls, content: bytes) -> "Manifest":
        fields = json.loads(content)
        return cls(**fields | {"parts": [Part(**part) for part in fields["parts"]]})


def to_date_keys(dates: Iterable[date | None]) -> list[str]:
    """Convert dates to sorted ISO strings for a manifest. A null date becomes the empty string."""
    return sorted(day.isoformat() if day else "" for day in dates)
