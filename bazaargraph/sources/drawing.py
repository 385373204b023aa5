"""Export the dashboard graph in Graphviz DOT format for layout and rendering by any viewer."""

from pyspark.sql import DataFrame


def _quote_dot_string(text: str | None) -> str:
    label = "(none)" if text is None else text
    return (
        '"' + label.replace("\\", "\\\\").replace('"', '\\"').replace("\n", "\\n") + '"'
    )


def to_dot(edges: DataFrame) -> str:
    """Serialize ``edges`` to DOT. The collected rows are bounded by the sample's edge count."""
    node_ids: dict[str | None, int] = {}
    lines = []
    for edge in edges.orderBy("src", "dst").collect():
        for name, color in ((edge.src, edge.src_color), (edge.dst, edge.dst_color)):
            if name not in node_ids:
                node_ids[name] = len(node_ids)
                lines.append(
                    f"{node_ids[name]} [label={_quote_dot_string(name)}, fillcolor={color}]"
                )
        lines.append(
            f"{node_ids[edge.src]} -> {node_ids[edge.dst]} [label={_quote_dot_string(edge.label)}]"
        )
    statements = ["layout=fdp", "node [style=filled]", *lines]
    return (
        "digraph {\n" + "".join(f"  {statement};\n" for statement in statements) + "}\n"
    )
