"""Storage layout and iterative plans: workspaces, salted adjacency, loops."""
