"""DataFrame transformations that validate, cast, number, aggregate and format statements."""
