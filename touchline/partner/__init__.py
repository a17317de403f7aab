"""A second provider, whose match, team and player ids must be mapped before its data can be joined."""
