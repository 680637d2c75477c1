"""Reading and writing: table folders, landed responses, id lists, JDBC."""
