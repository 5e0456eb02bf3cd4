SELECT id AS "ID", copy_id AS "COPY_ID", user_id AS "USER_ID", librarian_id AS "LIBRARIAN_ID",
       loan_date AS "LOAN_DATE", due_date AS "DUE_DATE", returned_at AS "RETURNED_AT" FROM loans
