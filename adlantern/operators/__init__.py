"""DataFrame-to-DataFrame operators with no dependency on the system clock or input paths.

`joins`, `ranking`, `versions` and `graphs` are generic building blocks that stay parallel
under key skew. The other modules use them to implement the advertising business logic.
"""
