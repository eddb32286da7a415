"""First names by gender and script."""

NAMES = {
    "female_latin": (
        "Aaliyah Abigail Adriana Agnes Aisha Alejandra Alexandra Alice Alicia Amanda Amelia Amina Amira Amy Ana Andrea Angela Angelika "
        "Anita Anja Ann Anna Anne Annette Antonia Ashley Astrid Aurora Barbara Beatrice Beatriz Birgit Brenda Brigitte Camila Camille Carla "
        "Carmen Carol Caroline Catherine Cecilia Charlotte Chloe Christina Christine Cindy Claire Clara Claudia Cristina Cynthia Daniela "
        "Deborah Debra Denise Diana Diane Donna Doris Dorothy Eleanor Elena Elisabeth Elizabeth Ella Elsa Emily Emma Erika Esther Eva "
        "Evelyn Fatima Fatma Fernanda Florence Frances Francesca Franziska Gabriela Gisela Giulia Gloria Greta Hannah Heather Heike Helen "
        "Helena Helga Ingrid Irene Isabel Isabella Jacqueline Jana Jane Janet Janice Jasmin Jean Jennifer Jessica Joan Johanna Josephine "
        "Joyce Juana Judith Judy Julia Julie Karen Karin Katharina Katherine Kathleen Katja Kelly Khadija Kimberly Kristina Larissa Laura "
        "Lauren Layla Lea Leila Lena Leticia Linda Lisa Lori Louise Lucia Lucy Luisa Madison Manon Margaret Margarita Maria Mariana Marie "
        "Marion Marlene Marta Martha Martina Mary Megan Melanie Melissa Mercedes Mia Michelle Monica Monika Nadia Nancy Natalia Natalie "
        "Nicole Nina Noor Nora Olivia Pamela Patricia Paula Petra Pilar Priya Rachel Raquel Rebecca Renate Rita Rosa Ruth Sabine Samantha "
        "Samira Sandra Sara Sarah Sharon Shirley Silvia Simone Sofia Sonia Sophia Sophie Stefanie Stephanie Susan Susanne Sylvie Teresa "
        "Theresa Ursula Valentina Valerie Vanessa Vera Veronica Victoria Virginia Wendy Yasmin Yolanda Yvonne Zainab Zoe "
    ).split(),
    "male_latin": (
        "Aaron Abdul Abdullah Adam Adrian Ahmed Alan Albert Alberto Alejandro Alex Alexander Alexandre Alfred Ali Amir Anders Andreas "
        "Andrew Anthony Antoine Antonio Arjun Arthur Benjamin Bernard Bernd Brandon Brian Bruce Bruno Carl Carlos Charles Christian "
        "Christoph Christopher Claude Craig Daniel David Dennis Diego Dieter Dirk Dmitri Donald Douglas Dylan Eduardo Edward Emil Enrique "
        "Eric Erik Ernst Ethan Eugene Felix Fernando Florian Francisco Frank Franz Frederick Gabriel Gary George Gerald Gerhard Giovanni "
        "Giuseppe Gregory Günter Hamza Hans Harald Harold Hassan Heinrich Heinz Helmut Henri Henry Herbert Horst Hugo Hussein Ian Ibrahim "
        "Ignacio Ivan Jack Jacob Jacques Jaime Jakob James Jan Jason Javier Jeffrey Jens Jeremy Jerry Jesse Joachim Joe Joel Johann "
        "Johannes John Johnny Jonathan Jorge Joseph Joshua José Juan Julian Julien Justin Jörg Jürgen Karl Keith Kenneth Kevin Khalid Klaus "
        "Kyle Larry Lars Laurent Lawrence Leon Lorenzo Louis Luca Lucas Luis Lukas Manfred Manuel Marc Marco Marcus Mario Mark Markus "
        "Martin Mateo Matthew Matthias Max Maximilian Michael Michel Miguel Mohamed Mohammad Mohammed Muhammad Nathan Nicholas Nicolas "
        "Nikolai Noah Olivier Omar Oscar Oskar Otto Pablo Pascal Patrick Paul Pedro Peter Philip Philipp Philippe Pierre Rafael Rahul "
        "Rainer Ralf Ralph Ramon Raymond René Ricardo Richard Robert Roberto Roger Roland Ronald Roy Russell Ryan Salvador Samuel Scott "
        "Sean Sebastian Sergio Simon Stefan Stephen Steven Sven Terry Theodore Thomas Tim Timothy Tobias Tom Tyler Uwe Victor Vincent "
        "Walter Wayne Werner William Wolfgang Xavier Yusuf Zachary "
    ).split(),
    "female_cyrillic": (
        "Алина Алла Анастасия Анна Валентина Валерия Варвара Вера Вероника Виктория Галина Дарья Евгения Екатерина Елена Елизавета Жанна "
        "Зинаида Зоя Инна Ирина Карина Кристина Ксения Лариса Лидия Любовь Людмила Маргарита Марина Мария Надежда Наталья Нина Оксана Ольга "
        "Полина Раиса Светлана Софья Тамара Татьяна Ульяна Юлия Яна "
    ).split(),
    "male_cyrillic": (
        "Александр Алексей Анатолий Андрей Антон Аркадий Артём Борис Вадим Валерий Василий Виктор Виталий Владимир Владислав Вячеслав "
        "Геннадий Георгий Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Леонид Максим Михаил Никита Николай "
        "Олег Павел Пётр Роман Руслан Семён Сергей Станислав Степан Тимофей Фёдор Юрий Яков Ярослав "
    ).split(),
}
