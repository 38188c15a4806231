"""What jobs need of their surroundings: a session, paths, scratch space and threads."""
