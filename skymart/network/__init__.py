"""Graph analysis of the route network: PageRank, connected components and shortest paths."""
