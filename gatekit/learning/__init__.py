"""Jobs that learn from loaded orders: identities, price bounds, risks and suggestions."""
