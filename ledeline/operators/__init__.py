"""DataFrame-to-DataFrame analyses of feeds, landing files and headlines."""
