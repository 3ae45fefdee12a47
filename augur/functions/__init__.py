"""Column expressions: scoring transforms, decision rules and fixed bins.

Everything here returns a ``Column`` built from Spark built-ins, so it runs
inside whole-stage code generation and also works on streaming frames.
"""

from augur.functions.bins import fixed_bins
from augur.functions.rules import rule_tree

__all__ = [ "fixed_bins", "rule_tree"]
