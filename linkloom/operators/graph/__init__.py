"""Graph analytics on plain DataFrames.

All modules use the same terminology:

* *edges* have the columns ``src``, ``dst`` and a positive integer ``weight``;
* *arcs* are directed edges, so an undirected edge corresponds to two arcs;
* *vertices* have a ``vertex_id`` column, and are required only for isolated vertices;
* *labels* assign at most one ``community`` to each ``vertex_id``. An unlabeled vertex uses its own
  id as its community.
"""
