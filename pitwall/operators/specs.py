"""Per-table cleaning rules held as data, and the one function that applies them.

Each spec lists the trusted columns in output order.  A field names its raw
source column and how the value is treated:

* ``text``  -- kept as text (numbers become decimal text), outer spaces kept;
* ``int``   -- tolerant 32-bit integer cast;
* ``float`` -- tolerant 32-bit float cast;
* ``fill``  -- text, with the missing marker ``\\N`` replaced by ``-1``.

``drops`` lists the raw columns the job discards.  Raw columns are looked up by
name, so a source whose columns arrive in another order still cleans right,
and a missing column fails the job instead of shifting names.  After the one
projection, rows equal in every output column collapse to one unless the spec
keeps repeats: the trusted drivers and status tables keep every raw row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from pitwall.functions.casts import FLOAT_TEXT, INT_TEXT, fill_marker, to_float, to_int, to_text

_CASTS = {"text": to_text, "int": to_int, "float": to_float, "fill": fill_marker}


@dataclass(frozen=True)
class Field:
    out: str
    raw: str
    kind: str = "text"


@dataclass(frozen=True)
class TableSpec:
    table: str
    fields: tuple[Field, ...]
    drops: tuple[str, ...] = ()
    dedup: bool = True

    @property
    def trusted_name(self) -> str:
        return f"{self.table}_df"

    @property
    def output_columns(self) -> list[str]:
        return [f.out for f in self.fields]

    @property
    def raw_columns(self) -> list[str]:
        """Every raw column the job reads or drops, without repeats."""
        seen: list[str] = []
        for name in [f.raw for f in self.fields] + list(self.drops):
            if name not in seen:
                seen.append(name)
        return seen


CIRCUITS = TableSpec(
    "circuits",
    (
        Field("cir_circuitId", "circuitId", "int"),
        Field("cir_name", "name"),
        Field("cir_location", "location"),
        Field("cir_country", "country"),
    ),
    drops=("url", "lat", "lng", "alt", "circuitRef"),
)

CONSTRUCTOR_RESULTS = TableSpec(
    "constructor_results",
    (
        Field("constRes_constructorResultsId", "constructorResultsId", "int"),
        Field("constRes_raceId", "raceId", "int"),
        Field("constRes_constructorId", "constructorId", "int"),
        Field("constRes_points", "points", "float"),
        Field("constRes_status", "status"),
    ),
)

CONSTRUCTOR_STANDINGS = TableSpec(
    "constructor_standings",
    (
        Field("consSt_constructorStandingsId", "constructorStandingsId", "int"),
        Field("consSt_raceId", "raceId", "int"),
        Field("consSt_constructorId", "constructorId", "int"),
        Field("consSt_points", "points", "float"),
        Field("consSt_position", "position", "int"),
        # The trusted schema spells this prefix differently; kept as published.
        Field("constSt_wins", "wins", "int"),
    ),
    drops=("positionText",),
)

CONSTRUCTORS = TableSpec(
    "constructors",
    (
        Field("const_constructorId", "constructorId", "int"),
        Field("const_name", "name"),
        Field("const_nationality", "nationality"),
    ),
    drops=("url", "constructorRef"),
)

DRIVER_STANDINGS = TableSpec(
    "driver_standings",
    (
        Field("drivSt_driverStandingsId", "driverStandingsId", "int"),
        Field("drivSt_raceId", "raceId", "int"),
        Field("drivSt_driverId", "driverId", "int"),
        Field("drivSt_points", "points", "float"),
        Field("drivSt_position", "position", "int"),
        Field("drivSt_wins", "wins", "int"),
    ),
    drops=("positionText",),
)

DRIVERS = TableSpec(
    "drivers",
    (
        Field("driv_driverId", "driverId", "int"),
        Field("driv_forename", "forename"),
        Field("driv_surname", "surname"),
        Field("driv_nationality", "nationality"),
    ),
    drops=("url", "number", "code", "driverRef", "dob"),
    dedup=False,
)

LAP_TIMES = TableSpec(
    "lap_times",
    (
        Field("lapt_raceId", "raceId", "int"),
        Field("lapt_driverId", "driverId", "int"),
        Field("lapt_lap", "lap", "int"),
        Field("lapt_position", "position", "int"),
        Field("lapt_time", "time"),
    ),
    drops=("milliseconds",),
)

PIT_STOPS = TableSpec(
    "pit_stops",
    (
        Field("pits_raceId", "raceId", "int"),
        Field("pits_driverId", "driverId", "int"),
        Field("pits_stop", "stop", "int"),
        Field("pits_lap", "lap", "int"),
        Field("pits_time", "time"),
        Field("pits_duration", "duration"),
    ),
    drops=("milliseconds",),
)

QUALIFYING = TableSpec(
    "qualifying",
    (
        Field("quali_qualify", "qualifyId", "int"),
        Field("quali_raceId", "raceId", "int"),
        Field("quali_driverId", "driverId", "int"),
        # The trusted schema spells this prefix differently; kept as published.
        Field("queali_constructorId", "constructorId", "int"),
        Field("quali_position", "position", "int"),
        Field("quali_q1", "q1"),
        Field("quali_q2", "q2"),
        Field("quali_q3", "q3"),
    ),
    drops=("number",),
)

STATUS = TableSpec(
    "status",
    (Field("statusId", "statusId", "int"), Field("status", "status")),
    dedup=False,
)

RACES = TableSpec(
    "races",
    (
        Field("races_raceId", "raceId", "int"),
        Field("races_year", "year", "int"),
        Field("races_round", "round", "int"),
        Field("races_circuitId", "circuitId", "int"),
        Field("races_name", "name"),
        Field("races_date", "date"),
        Field("races_time", "time"),
    ),
    drops=(
        "url",
        "fp1_date", "fp1_time", "fp2_date", "fp2_time", "fp3_date", "fp3_time",
        "quali_date", "quali_time", "sprint_date", "sprint_time",
    ),
)

RESULTS = TableSpec(
    "results",
    (
        Field("res_resultId", "resultId", "int"),
        Field("res_raceId", "raceId", "int"),
        Field("res_driverId", "driverId", "int"),
        Field("res_constructorId", "constructorId", "int"),
        Field("res_grid", "grid", "int"),
        Field("res_positionOrder", "positionOrder", "int"),
        Field("res_points", "points", "float"),
        Field("res_laps", "laps", "int"),
        Field("res_time", "time", "fill"),
        Field("res_milliseconds", "milliseconds", "int"),
        Field("res_fastestLap", "fastestLap", "int"),
        Field("res_rank", "rank", "int"),
        Field("res_fastestLapTime", "fastestLapTime", "fill"),
        Field("res_fastestLapSpeed", "fastestLapSpeed"),
        Field("res_statusId", "statusId", "int"),
    ),
    drops=("number", "position", "positionText"),
)

SPRINT_RESULTS = TableSpec(
    "sprint_results",
    (
        *(
        Field("resultId", "resultId"),
        Field("raceId", "raceId"),
        Field("driverId", "driverId", "int"),
        Field("constructorId", "constructorId", "int"),
        Field("grid", "grid", "int"),
        Field("position", "position", "int"),
        Field("points", "points", "float"),
        Field("laps", "laps", "int"),
        Field("time", "time"),
        Field("milliseconds", "milliseconds", "int"),
        Field("fastestLap", "fastestLap", "int"),
        Field("fastestLapTime", "fastestLapTime"),
        Field("statusId", "statusId", "int"),
    ),
        # Part of the trusted sprint schema: raceId under the int cast; not a key.
        Field("resultsId", "raceId", "int"),
    ),
    drops=("number", "positionText", "positionOrder"),
)

SEASONS = TableSpec(
    "seasons",
    (Field("seasons_year", "year", "int"),),
    drops=("url",),
)

SPECS: dict[str, TableSpec] = {
    s.table: s
    for s in (
        CIRCUITS, CONSTRUCTOR_RESULTS, CONSTRUCTOR_STANDINGS, CONSTRUCTORS, DRIVER_STANDINGS,
        DRIVERS, LAP_TIMES, PIT_STOPS, QUALIFYING, STATUS, RACES, RESULTS, SPRINT_RESULTS, SEASONS,
    )
}

# The twelve tables the source database holds; seasons and constructor
# results have no source table and are built from others when needed.
SOURCE_TABLES = (
    "circuits", "constructors", "status", "drivers", "races", "results", "sprint_results",
    "qualifying", "lap_times", "pit_stops", "driver_standings", "constructor_standings",
)


def spec_projection(raw: DataFrame, spec: TableSpec) -> list[Column]:
    """The spec's output columns as expressions over ``raw`` (drops, casts, fills, renames).

    Works on the raw CSV (all text) and on the source table (numeric ids)
    alike: each cast looks at the incoming column type.
    """
    types = {f.name.lower(): f.dataType for f in raw.schema.fields}
    projection = []
    for field in spec.fields:
        dtype = types.get(field.raw.lower())
        if dtype is None:
            raise ValueError(f"{spec.table}: raw column {field.raw!r} is missing")
        projection.append(_CASTS[field.kind](field.raw, dtype).alias(field.out))
    return projection


def clean_table(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply a spec: one projection, then distinct unless the spec keeps repeats."""
    out = raw.select(*spec_projection(raw, spec))
    return out.distinct() if spec.dedup else out


def _sql_cast(field: Field) -> str:
    """The DuckDB expression for one field, mirroring the Spark casts."""
    text = f'CAST("{field.raw}" AS VARCHAR)'
    if field.kind == "int":
        return f"TRY_CAST(NULLIF(regexp_extract({text}, '{INT_TEXT}', 1), '') AS INTEGER)"
    if field.kind == "float":
        return f"TRY_CAST(NULLIF(regexp_extract({text}, '{FLOAT_TEXT}', 1), '') AS FLOAT)"
    if field.kind == "fill":
        return f"CASE WHEN {text} = '\\N' THEN '-1' ELSE {text} END"
    return text


def cleaning_sql(spec: TableSpec, source: str | None = None) -> str:
    """Reference SQL (DuckDB dialect) for a spec over a source table or subquery."""
    items = ", ".join(f'{_sql_cast(f)} AS "{f.out}"' for f in spec.fields)
    distinct = "DISTINCT " if spec.dedup else ""
    return f"SELECT {distinct}{items} FROM {source or spec.table}"
