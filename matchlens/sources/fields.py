"""Schema evolution for wire fields added to the raw table after its creation."""

import json
import re

from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from matchlens.schemas import MESSAGES_SCHEMA, RAW_EVENTS_SCHEMA, Columns
from matchlens.sources.folders import Folder

_RESERVED_COLUMNS = {*RAW_EVENTS_SCHEMA, *MESSAGES_SCHEMA, "event_date"}
_JSON_TYPES = ("string", "boolean", "int", "bigint", "double")


class AddedFields:
    """Versioned schema of the added fields, stored with the table so that every rewrite preserves these columns."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def read(self) -> Columns:
        """Return the fields of the latest fully written schema version."""
        versions = map(self._folder.read, reversed(self._folder.names()))
        return json.loads(next(filter(None, versions), "{}"))

    def declare(self, fields: Columns) -> None:
        """Register all added fields, including existing ones. Dropping a column or changing its type is rejected."""
        schema = StructType(
            [
                StructField(name, DataType.fromDDL(data_type))
                for name, data_type in fields.items()
            ]
        )
        _check_decodable(schema)
        declared = {field.name: field.dataType.simpleString() for field in schema}
        existing = self.read()
        if conflicts := {name for name in declared if name in _RESERVED_COLUMNS}:
            raise ValueError(
                f"the raw table's own columns cannot be declared anew: {', '.join(sorted(conflicts))}"
            )
        if changed := [
            name
            for name, data_type in existing.items()
            if declared.get(name) != data_type
        ]:
            raise ValueError(
                f"stored columns cannot be dropped or retyped: {', '.join(changed)}"
            )
        if declared != existing:
            self._folder.write(
                f"{len(self._folder.names()):06}.json",
                json.dumps(existing | declared).encode(),
            )


def _check_decodable(data_type: DataType) -> None:
    if isinstance(data_type, StructType):
        for field in data_type:
            if not re.fullmatch(r"[a-z][a-z0-9_]*", field.name):
                raise ValueError(
                    f"a field's name may hold only a-z, 0-9 and _, unlike {field.name!r}"
                )
            _check_decodable(field.dataType)
    elif isinstance(data_type, ArrayType):
        _check_decodable(data_type.elementType)
    elif data_type.simpleString() not in _JSON_TYPES:
        raise ValueError(f"a field cannot have the type {data_type.simpleString()}")
