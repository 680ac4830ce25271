"""Distributed maximal matching of large graphs on Spark DataFrames.

The package computes maximal matchings of edge lists (a degree-prioritized
greedy algorithm and a randomized Luby-style algorithm), verifies submitted
matchings against their graphs, profiles graphs to choose an algorithm, and
keeps live graphs current from change streams.  Every operator is a function
from DataFrames to DataFrames; no edge or vertex list ever passes through the
Spark driver.

Subpackages:

* ``functions`` -- column expressions: line parsing, pair orientation, scores.
* ``sources``   -- loading tables and text edge/matching files, writing matchings.
* ``operators`` -- graph, matching, verification, component, profile and run-log
  operators.
* ``plans``     -- ready-made jobs over a folder of input tables, one per report.
* ``streaming`` -- Structured Streaming jobs over the change-event feed.
"""

from graphmatch.session import checkpoint_dir, scratch_dir

__all__ = ["checkpoint_dir", "scratch_dir"]
