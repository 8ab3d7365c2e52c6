"""Player, weapon and match reports computed from the Silver layer."""
