"""Access control: a reader sees workspaces granted to them or to groups they directly belong to."""
