"""Schemas, key constraints and model features for the accident tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

# Ingestion metadata columns, placed before and after the source columns in raw rows.
ROW_ORDER = "row_seq"
RECEIVED_ON = "received_on"


@dataclass(frozen=True)
class TableSpec:
    """A table's source columns and the key constraints enforced on load.

    A child table references its ``parent`` through the parent's key columns. Key columns listed
    in ``nullable_key`` may be null and are compared with null-safe equality.
    """

    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    nullable_key: tuple[str, ...] = ()
    parent: TableSpec | None = None

    @property
    def required_key(self) -> tuple[str, ...]:
        return tuple(column for column in self.key if column not in self.nullable_key)

    @property
    def link(self) -> tuple[str, ...]:
        """The join key to the parent table, or this table's own key if it has no parent."""
        return self.parent.key if self.parent else self.key

    @property
    def attributes(self) -> tuple[str, ...]:
        """The non-key source columns."""
        return tuple(column for column in self.columns if column not in self.key)

    @property
    def ancestors(self) -> tuple[TableSpec, ...]:
        return (*self.parent.ancestors, self.parent) if self.parent else ()

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def header_line(self) -> str:
        return ",".join(
            "Num_Acc" if column == "num_acc" else column for column in self.columns
        )

    @property
    def stored_schema(self) -> StructType:
        """The schema of the loaded table, with every source column as a string."""
        return StructType(
            [StructField(column, StringType()) for column in self.columns]
        )

    @property
    def raw_schema(self) -> StructType:
        """The schema of raw deliveries, with ingestion metadata and an integer accident number."""
        source_fields = [
            StructField(column, LongType() if column == "num_acc" else StringType())
            for column in self.columns
        ]
        return StructType(
            [
                StructField(ROW_ORDER, LongType()),
                *source_fields,
                StructField(RECEIVED_ON, DateType()),
            ]
        )


Tables = Mapping[TableSpec, DataFrame]


def _split_names(text: str) -> tuple[str, ...]:
    return tuple(text.split())


# Column order and spelling follow the supplier's source files.
ACCIDENTS = TableSpec(
    "caracteristics",
    _split_names(
        "num_acc an mois jour hrmn lum agg int atm col com adr gps lat long dep"
    ),
    key=("num_acc",),
)
PLACES = TableSpec(
    "places",
    _split_names(
        "num_acc catr voie v1 v2 circ nbv pr pr1 vosp prof plan lartpc larrout surf infra situ env1"
    ),
    key=("num_acc",),
    parent=ACCIDENTS,
)
VEHICLES = TableSpec(
    "vehicles",
    _split_names("num_acc senc catv occutc obs obsm choc manv num_veh"),
    key=("num_acc", "num_veh"),
    parent=ACCIDENTS,
)
USERS = TableSpec(
    "users",
    _split_names(
        "num_acc place catu grav sexe trajet secu locp actp etatp an_nais num_veh"
    ),
    key=("num_acc", "num_veh", "place"),
    nullable_key=("place",),
    parent=VEHICLES,
)
HOLIDAYS = TableSpec("holidays", ("ds", "holiday"), key=("ds",))

# Requests to delete one vehicle, or a whole accident when num_veh is null.
REMOVALS = TableSpec(
    "removals",
    ("num_acc", "num_veh"),
    key=("num_acc", "num_veh"),
    nullable_key=("num_veh",),
)

TABLES = (ACCIDENTS, PLACES, VEHICLES, USERS, HOLIDAYS)

# Source tables of the wide people table, in output column order.
PEOPLE_TABLES = (USERS, VEHICLES, ACCIDENTS, PLACES)
PERSON_KEY = USERS.key
WIDE_COLUMNS = (
    USERS.columns + VEHICLES.attributes + ACCIDENTS.attributes + PLACES.attributes
)

# The severity column and its codes.
SEVERITY = "grav"
UNHARMED = "1"
KILLED = "2"
IN_HOSPITAL = "3"
SLIGHTLY_HURT = "4"

# Model feature columns, grouped by person, vehicle, accident and site.
FEATURES = _split_names("""
    catu sexe trajet secu locp actp etatp an_nais
    senc catv obsm choc manv
    an mois jour hrmn lum agg int atm col com gps
    catr circ nbv pr1 vosp prof plan surf infra situ env1
    """)


def group_by_dependency_level(specs: Iterable[TableSpec]) -> list[list[TableSpec]]:
    """Group tables into levels, so that each table's parent is in an earlier level."""
    levels: dict[int, list[TableSpec]] = {}
    for spec in specs:
        levels.setdefault(len(spec.ancestors), []).append(spec)
    return [levels[depth] for depth in sorted(levels)]


def get_descendants(spec: TableSpec) -> list[TableSpec]:
    """Return the tables that depend on ``spec``, directly or transitively."""
    return [table for table in TABLES if spec in table.ancestors]
