"""The staged merge: prune every fragment first, then look at what was pruned.

Every fragment summary is pruned to note sets found in at least two of its pieces, and the good
rows are merged.  The pruned rows then come in two kinds:

- rows whose notes are good in another fragment ("rescued") count only if they were rescued from
  at least two fragments; notes rescued from a single fragment are lost;
- rows whose notes are good nowhere are totalled and kept, single ones included.

``dictionary.build_dictionary`` loses nothing and is what new work should use; the staged result
is for comparison with dictionaries that were published that way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chordstats.operators import dictionary as D
from chordstats.session import checkpointed


def staged_dictionary(fragments: DataFrame, min_frequency: int = 2) -> DataFrame:
    """Summary of the good rows, the rare rows, and the rescued rows that repeat."""
    split = checkpointed(D.prune_split(D.fragment_summary(fragments), min_frequency))
    rescued = D.repeated_keys(D.refuse_rescued(split))
    return D.merge_summaries(D.tournament_summary(split), D.refuse_rare(split), rescued)
