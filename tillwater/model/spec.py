"""The vocabulary in which tables are declared. Checks, parsing and deletes are derived from it."""

from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql.types import DataType, StructField, StructType, TimestampType

LANDED_AT = "landed_at"


class OnDelete(Enum):
    """What deleting a parent row does to the rows that point at it."""

    RESTRICT = auto()
    CASCADE = auto()
    SET_NULL = auto()


class Default(Enum):
    """Defaults that are not constants."""

    NOW = auto()


@dataclass(frozen=True)
class Field:
    """A column and the rules on its values. Bounds are inclusive; lengths count code points."""

    name: str
    type: DataType
    required: bool = False
    default: object = None
    max_length: int | None = None
    minimum: int | None = None
    maximum: int | None = None
    allowed: tuple[str, ...] = ()
    unique: bool = False
    parent: str | None = None
    on_delete: OnDelete = OnDelete.RESTRICT

    @property
    def bounded(self) -> bool:
        return self.minimum is not None or self.maximum is not None


@dataclass(frozen=True)
class Table:
    """A table whose rows carry their last change time. Its key is by default its first field."""

    name: str
    fields: tuple[Field, ...]
    change_time: str = "updated_at"
    keyed_by: str | None = None

    @classmethod
    def of_schema(cls, name: str, schema: StructType) -> "Table":
        """A table that has these columns and no rules."""
        return cls(
            name, tuple(Field(column.name, column.dataType) for column in schema)
        )

    def __getitem__(self, column: str) -> Field:
        return {field.name: field for field in self.fields}[column]

    @property
    def key(self) -> str:
        return self.keyed_by or self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        """Every column is nullable here: a missing value is for the checks to report."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def landed_schema(self) -> StructType:
        """The schema in the lake, where each row also carries the time of its batch."""
        return self.schema.add(LANDED_AT, TimestampType())
