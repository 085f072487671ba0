"""DataFrame transformations.

All operators allow for key skew: a single user, product, term or session may account for a large
fraction of all rows.
"""
