"""Schemas of the input tables and the layouts of their CSV files."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple


class Field(NamedTuple):
    """A column's name, data type and CSV header."""

    name: str
    data_type: str
    heading: str


@dataclass(frozen=True)
class TableLayout:
    """The columns of a table, in file order."""

    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def headings(self) -> list[str]:
        return [field.heading for field in self.fields]

    @property
    def schema(self) -> str:
        """The DDL schema with the column names and their data types."""
        return ", ".join(f"`{field.name}` {field.data_type}" for field in self.fields)

    @property
    def text_schema(self) -> str:
        """The DDL schema with one string column per CSV header."""
        return ", ".join(f"`{field.heading}` string" for field in self.fields)

    def without(self, *names: str) -> TableLayout:
        return TableLayout(
            tuple(field for field in self.fields if field.name not in names)
        )


PASSENGER_TRAIN_LAYOUT = TableLayout(
    (
        Field("passenger_id", "bigint", "PassengerId"),
        Field("survived", "int", "Survived"),
        Field("pclass", "int", "Pclass"),
        Field("name", "string", "Name"),
        Field("sex", "string", "Sex"),
        Field("age", "double", "Age"),
        Field("sib_sp", "int", "SibSp"),
        Field("parch", "int", "Parch"),
        Field("ticket", "string", "Ticket"),
        Field("fare", "double", "Fare"),
        Field("cabin", "string", "Cabin"),
        Field("embarked", "string", "Embarked"),
    )
)
PASSENGER_TEST_LAYOUT = PASSENGER_TRAIN_LAYOUT.without("survived")

RETAIL_TRAIN_LAYOUT = TableLayout(
    (
        Field("row_id", "bigint", "Row_Id"),
        Field("item_identifier", "string", "Item_Identifier"),
        Field("item_weight", "double", "Item_Weight"),
        Field("item_fat_content", "string", "Item_Fat_Content"),
        Field("item_visibility", "double", "Item_Visibility"),
        Field("item_type", "string", "Item_Type"),
        Field("item_mrp", "double", "Item_MRP"),
        Field("outlet_identifier", "string", "Outlet_Identifier"),
        Field("outlet_establishment_year", "int", "Outlet_Establishment_Year"),
        Field("outlet_size", "string", "Outlet_Size"),
        Field("outlet_location_type", "string", "Outlet_Location_Type"),
        Field("outlet_type", "string", "Outlet_Type"),
        Field("item_outlet_sales", "double", "Item_Outlet_Sales"),
    )
)
RETAIL_TEST_LAYOUT = RETAIL_TRAIN_LAYOUT.without("item_outlet_sales")

CSV_LINES_SCHEMA = "line_id bigint, file_name string, split string, line_no int, exported_at timestamp_ntz, raw_line string"
CORRECTIONS_SCHEMA = "correction_id bigint, passenger_id bigint, issued_at timestamp_ntz, embarked string, fare double, age double"

TABLE_SCHEMAS = {
    "passenger_train": PASSENGER_TRAIN_LAYOUT.schema,
    "passenger_test": PASSENGER_TEST_LAYOUT.schema,
    "passenger_csv_lines": CSV_LINES_SCHEMA,
    "passenger_corrections": CORRECTIONS_SCHEMA,
    "retail_train": RETAIL_TRAIN_LAYOUT.schema,
    "retail_test": RETAIL_TEST_LAYOUT.schema,
    "retail_csv_lines": CSV_LINES_SCHEMA,
}
