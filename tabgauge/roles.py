"""Column role definitions for a table."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Roles:
    """Column roles used by checks, drift tests and models.

    Attributes:
        index: Row identifier column, which also defines the dataset's row order.
        label: Target class column.
        numeric: Numeric feature columns.
        categorical: Categorical feature columns, compared only for equality.
        text: Free-text and code columns, which are checked but not used as features.
        datetime: Optional observation timestamp column.
    """

    index: str
    label: str
    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    text: tuple[str, ...] = ()
    datetime: str | None = None

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.numeric, *self.categorical)

    @property
    def identifiers(self) -> tuple[str, ...]:
        return (self.index, self.datetime) if self.datetime else (self.index,)
