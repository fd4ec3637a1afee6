"""SQL expressions for the occupation code hierarchy: major group `29`, parent `29-1141`, child `29-1141.01`."""

from wagemill.functions.cells import matches


def parent_code(code: str) -> str:
    """Extract the text before the first dot, or the whole code if it has no dot."""
    return f"substring_index({code}, '.', 1)"


def major_group(code: str) -> str:
    """Extract the two leading digits if followed by a hyphen, otherwise return null."""
    has_group = matches(code, r"\A[0-9]{2}-")
    return f"if({has_group}, substr({code}, 1, 2), NULL)"


def is_parent_code(code: str) -> str:
    """Check whether the code matches NN-NNNN exactly. There are at most one million such codes."""
    return matches(code, r"\A[0-9]{2}-[0-9]{4}\z")


def is_child_code(code: str) -> str:
    """Check whether the code matches NN-NNNN.NN exactly."""
    return matches(code, r"\A[0-9]{2}-[0-9]{4}\.[0-9]{2}\z")


def is_code(code: str) -> str:
    """Check whether the code is a well-formed parent or child code."""
    return f"({is_parent_code(code)} OR {is_child_code(code)})"
