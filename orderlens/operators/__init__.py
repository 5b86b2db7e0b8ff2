"""Business rules as DataFrame transformations, and the skew-resistant joins, ranking and sampling they build on."""
