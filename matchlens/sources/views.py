"""Views whose definitions are persisted alongside their tables, so that later sessions can register them again."""

from matchlens.sources.folders import Folder
from matchlens.sources.lakehouse import Lakehouse

_VIEW_SUFFIX = ".view"


def publish_view(
    lakehouse: Lakehouse, layer: str, name: str, source: str, query: str
) -> None:
    """Persist and create a view over one table in the layer. The query refers to that table as ``source``."""
    Folder(lakehouse.spark, lakehouse.path(layer, source)).write(
        f"_{name}{_VIEW_SUFFIX}", query.encode()
    )
    _create_view(lakehouse, layer, name, source, query)


def register_views(lakehouse: Lakehouse, layer: str, source: str) -> None:
    """Register a table's published views in the catalog."""
    folder = Folder(lakehouse.spark, lakehouse.path(layer, source))
    for file in folder.names():
        if file.endswith(_VIEW_SUFFIX):
            _create_view(
                lakehouse,
                layer,
                file[1:].removesuffix(_VIEW_SUFFIX),
                source,
                folder.read(file).decode(),
            )


def _create_view(
    lakehouse: Lakehouse, layer: str, name: str, source: str, query: str
) -> None:
    namespace = lakehouse.namespace(layer)
    definition = f"WITH source AS (SELECT * FROM {namespace}.{source}) {query}"
    lakehouse.spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {definition}")
