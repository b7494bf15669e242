"""RAG pipeline that builds grounded prompts and answers from guidelines and provider questions."""
