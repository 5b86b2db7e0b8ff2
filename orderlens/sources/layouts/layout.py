"""A table's declared schema and its documentation, kept together so that they cannot drift apart."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

# A column's name, type and description.
Field = tuple[str, DataType, str]


@dataclass(frozen=True)
class Layout:
    name: str
    description: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [name for name, _, _ in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type, _ in self.fields]
        )

    @property
    def descriptions(self) -> dict[str, str]:
        return {name: description for name, _, description in self.fields}

    def plus(self, *fields: Field) -> "Layout":
        return Layout(self.name, self.description, self.fields + fields)
