"""linkrank: link analysis of large directed graphs on Spark.

Load a graph (adjacency text or a crawl's link and page tables), profile it,
rank its nodes by damped propagation and write rankings and reports.  See
``linkrank.plans.runs`` for complete runs and ``linkrank.cli`` for the
command line.
"""

from linkrank.graph import Graph
from linkrank.operators.rank import RankParams, Run, rank_converged, rank_fixed

__all__ = ["Graph", "RankParams", "Run", "rank_converged", "rank_fixed"]
