"""DataFrame building blocks shared by the analyses.

Each operator is a plain function from DataFrames to a DataFrame, built only
from Spark's own relational operators, so Catalyst can push filters, prune
columns and pick join strategies.
"""

from cartwheel.operators.asof import asof_edge
from cartwheel.operators.dimensions import broadcast_if_small, expand_counts
from cartwheel.operators.ranking import top_k
from cartwheel.operators.ranges import join_ranges
from cartwheel.operators.ordered import islands, neighbour, running_sum, session_summary
from cartwheel.operators.percentiles import continuous_percentiles

__all__ = ["asof_edge", "broadcast_if_small", "expand_counts", "top_k", "join_ranges",
           "islands", "neighbour", "running_sum", "session_summary", "continuous_percentiles"]
